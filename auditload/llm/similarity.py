"""Joining documents whose sets of word sequences overlap almost completely.

A document's set holds its distinct sequences of a few words (shingles),
as 64-bit hashes.  Two documents link when the Jaccard similarity of their
sets reaches a threshold.  The order of all shingles, rare ones first, is cut
into fragments; overlaps are counted fragment by fragment and summed per pair.

Few documents ever get that far:

1. Documents with equal sets form one class, with one representative.
2. In the first fragment alone, a document with too many shingles that no
   other class has can't reach the threshold with anyone, and is settled.
3. A pair must share one of its rarest shingles.  Around each, documents are
   first compared with the least edited one only, so a thousand copies of a
   text cost a thousand comparisons.
4. Pairs still in different components are compared if they can reach the
   threshold, judging by what each shares with that least edited document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auditload.llm import wordscan
from auditload.llm.components import connected_components
from auditload.llm.tables import if_small, read_table, stored

# The first fragment is the quarter of all hashes that start with two zero bits.
FIRST_FRAGMENT = np.uint64(1 << 62)
SKETCH_SCHEMA = "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, fragment array<bigint>"


def shingle_sets(texts: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Distinct shingles by group of texts: first text, end of each text's shingles, and the shingles, sorted by text."""
    factors = np.cumprod(np.full(width, wordscan.BASE, np.uint64))
    for words in wordscan.scan(texts, lower=True):
        hashes, at = words.hashes(), words.texts
        counts = np.maximum(np.diff(at) - width + 1, np.minimum(np.diff(at), 1))
        owner = np.repeat(np.arange(len(counts)), counts)
        start = at[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        value = np.zeros(len(owner), np.uint64)
        padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
        for j in range(width):
            value += np.where(start + j < at[owner + 1], padded[start + j], np.uint64(0)) * factors[j]
        value = wordscan.mix(value)
        order = np.lexsort((value, owner))
        owner, value = owner[order], value[order]
        new = np.ones(len(value), bool)
        new[1:] = (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])
        yield words.first, np.cumsum(np.bincount(owner[new], minlength=len(counts))), value[new]


def _sketches(width: int):
    """Per document its set's size, two hashes of the whole set, and its shingles in the first fragment."""
    def sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
        total = np.concatenate([[np.uint64(0)], np.cumsum(values, dtype=np.uint64)])
        return np.diff(total[np.concatenate([[0], ends])]).view(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, ends, shingles in shingle_sets(batch.column("text"), width):
                early = shingles < FIRST_FRAGMENT
                early_ends = np.concatenate([[0], np.cumsum(early)])[np.concatenate([[0], ends])]
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id").slice(first, len(ends)),
                    "n_shingles": np.diff(ends, prepend=0).astype(np.int64),
                    "set_a": sums(wordscan.mix(shingles ^ wordscan.BASE), ends),
                    "set_b": sums(wordscan.mix(shingles + wordscan.BASE), ends),
                    "fragment": pa.ListArray.from_arrays(early_ends.astype(np.int32), shingles[early].view(np.int64)),
                })
    return run


def _shingle_rows(width: int):
    """One row per document and distinct shingle."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for first, ends, shingles in shingle_sets(batch.column("text"), width):
                sizes = np.diff(ends, prepend=0).astype(np.int64)
                yield pa.record_batch({
                    "id": np.repeat(ids[first: first + len(sizes)], sizes),
                    "n": np.repeat(sizes, sizes), "shingle": shingles.view(np.int64),
                })
    return run


def _reaches(overlap: Column, total: Column, percent: int) -> Column:
    """Whether two sets of ``total`` elements together, ``overlap`` of them shared, are similar enough."""
    return 100 * overlap >= percent * (total - overlap)


def _overlaps(pairs: DataFrame, segments: DataFrame) -> DataFrame:
    """Pairs (a, b) with the size of their sets' overlap, counted by fragment and summed."""
    left = segments.select(F.col("id").alias("a"), "fragment", F.col("shingles").alias("of_a"))
    right = segments.select(F.col("id").alias("b"), "fragment", F.col("shingles").alias("of_b"))
    return (
        pairs.join(left, "a").join(right, ["b", "fragment"])
        .groupBy(*pairs.columns).agg(F.sum(F.size(F.array_intersect("of_a", "of_b"))).alias("overlap"))
    )


def _rare_postings(docs: DataFrame, classes: DataFrame, sketches: DataFrame, fragments: DataFrame, width: int, percent: int) -> DataFrame:
    """Shingles that several classes have, for every representative that could reach the threshold with another.

    Columns: id, n (set size), own (shingles no other class has), df (classes
    having the shingle), place (in the document, rarest first) and shingle.
    """
    spare = 100 - percent
    alone = (
        fragments.select("set_a", F.explode("fragment").alias("shingle"))
        .groupBy("shingle").agg(F.min("set_a").alias("set_a"), F.max("set_a").alias("other"))
        .where("set_a = other").groupBy("set_a").agg(F.count(F.lit(1)).alias("own"))
    )
    open_ids = stored(
        classes.where("n_shingles > 0").join(alone, "set_a", "left")
        .where(100 * F.coalesce("own", F.lit(0)) <= spare * F.col("n_shingles")).select(F.col("rep").alias("doc_id")),
        "open_documents",
    )
    rows = docs.join(if_small(open_ids, 16), "doc_id", "left_semi").select("doc_id", "text").mapInArrow(
        _shingle_rows(width), "id bigint, n bigint, shingle bigint")
    # A document's shingles are distinct already, unless its row is repeated.
    repeated = sketches.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
    rows = stored(rows if repeated.isEmpty() else rows.distinct(), "shingles")
    shared = rows.groupBy("shingle").agg(F.count(F.lit(1)).alias("df")).where("df > 1")
    return stored(
        rows.join(shared, "shingle").selectExpr(
            "id", "n", "df", "shingle", "n - count(1) OVER (PARTITION BY id) AS own",
            "row_number() OVER (PARTITION BY id ORDER BY df, shingle) AS place",
        ).where(100 * F.col("own") <= spare * F.col("n")),
        "postings",
    )


def similar_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Every document with its set's size and the smallest document id it is linked to, directly or through others.

    Words are runs of anything but ASCII white space, with A-Z as a-z; a
    text of fewer than ``width`` words has its whole sequence as its only
    shingle.  Texts without words, NULL ones included, link with nothing.
    Rows that repeat a document id must repeat its text and give equal rows;
    rows without an id get a NULL component.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    # The fragments, most of a sketch, are needed once: they are computed again instead of kept on disk.
    fragments = docs.mapInArrow(_sketches(width), SKETCH_SCHEMA)
    sketches = stored(fragments.drop("fragment"), "sketches")
    same = ["n_shingles", "set_a", "set_b"]
    classes = stored(sketches.where("doc_id IS NOT NULL").groupBy(*same).agg(F.min("doc_id").alias("rep")), "classes")
    postings = _rare_postings(docs, classes, sketches, fragments, width, percent)

    # Ranges of the global order, which starts with the rarest shingles.
    segments = stored(
        postings.groupBy("id", F.least(F.floor(F.log2("df") / 3), F.lit(3)).alias("fragment"))
        .agg(F.collect_list("shingle").alias("shingles")), "segments",
    )
    spare = F.floor((100 - percent) * F.col("n") / 100) - F.col("own")
    early = postings.where(F.col("place") <= spare + 1).select("shingle", "id", "n", "own", "place")
    hubs = (
        early.groupBy("shingle").agg(F.min(F.struct((F.col("own") / F.col("n")).alias("edited"), "id", "n")).alias("hub"), F.count(F.lit(1)).alias("size"))
        .where("size > 1").select("shingle", F.col("hub.id").alias("hub"), F.col("hub.n").alias("hub_n"))
    )
    early = stored(early.join(hubs, "shingle"), "early_postings")
    spokes = stored(
        _overlaps(early.where("id <> hub").select(F.col("id").alias("a"), F.col("hub").alias("b"), "n", "hub_n").distinct(), segments),
        "spokes",
    )
    near = spokes.where(_reaches(F.col("overlap"), F.col("n") + F.col("hub_n"), percent)).select("a", "b")
    found = stored(connected_components(near), "components")

    rest = (
        early.join(found.withColumnRenamed("node", "id"), "id", "left")
        .join(spokes.select(F.col("a").alias("id"), F.col("b").alias("hub"), "overlap"), ["id", "hub"], "left")
        .select("shingle", "id", "n", "place", (F.col("n") - F.col("own")).alias("shared"),
                F.coalesce("component", "id").alias("component"),
                F.when(F.col("id") == F.col("hub"), F.col("n") - F.col("own")).otherwise(F.coalesce("overlap", F.lit(0))).alias("near_hub"))
    )
    several = rest.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    rest = stored(rest.join(several.select("shingle"), "shingle", "left_semi"), "unsettled")
    a, b = rest.alias("a"), rest.alias("b")
    total = F.col("a.n") + F.col("b.n")
    most = F.least("a.near_hub", "b.near_hub") + F.least(
        F.col("a.shared") - F.col("a.near_hub"), F.col("b.shared") - F.col("b.near_hub"))
    # The first shingle a pair shares has all the others behind it, so it stands early in both documents.
    least = F.ceil(percent * total / (100 + percent))
    first = (F.col("a.place") + least <= F.col("a.shared") + 1) & (F.col("b.place") + least <= F.col("b.shared") + 1)
    pairs = stored(
        a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.id") < F.col("b.id"))
               & (F.col("a.component") != F.col("b.component")) & first & _reaches(most, total, percent))
        .select(F.col("a.id").alias("a"), F.col("b.id").alias("b"), total.alias("total")).distinct(),
        "pairs",
    )
    late = stored(_overlaps(pairs, segments).where(_reaches(F.col("overlap"), F.col("total"), percent)).select("a", "b"), "late_links")
    if late.head(1):
        found = connected_components(found.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(late))

    classes = classes.join(found.withColumnRenamed("node", "rep"), "rep", "left").select(
        *same, F.coalesce("component", "rep").alias("component_id"))
    return sketches.select("doc_id", *same).join(if_small(stored(classes, "class_components"), 40), same, "left").select(
        "doc_id", "n_shingles",
        F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of the folder's ``documents`` that share 85 of 100 of their four-word sequences."""
    return similar_groups(read_table(spark, folder, "documents"), width=4, percent=85)
