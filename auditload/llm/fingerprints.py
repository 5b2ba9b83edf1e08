"""Document fingerprints from what follows common words.

Texts on a page's edge (menus, notices) hold few function words, running
text many.  A signature is a chain: a common word and the content words
among the next three.  A document's fingerprint is its set of signatures, so
it follows the running text.  Likeness is the Jaccard similarity of two sets.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from auditload.llm.tables import if_small, read_table, stored, with_own_keys

# The commonest function words of English, German, French and Spanish.
ANCHORS = """the of and to in is a that it was for on are as with be at by this from der die und den von zu das mit sich
 des auf für ist im dem nicht ein eine als le la les de et un une du en que qui dans par pour pas sur au avec est el los
 las y del se por con su para al lo como una""".split()
CHAIN = 3
# Lower bits of an id that tell the documents of one stretch apart; they are sorted together.
STRETCH_BITS = 10


def add_signatures(docs: DataFrame, text: str, into: str) -> DataFrame:
    """Add a text's signatures, a sorted array of 32-bit hashes.

    Words that no common word comes near, as in tables and lists, sign for
    themselves.  A text that gives no signature that way is signed by its
    words; one without words by nothing.
    """
    codes, anchored = F.col("_codes"), F.col("_anchored")
    anchors = [F.hash(F.lit(w)) for w in ANCHORS]

    def sign(i: Column) -> Column:
        after = [F.when(F.get(anchored, i + j), F.lit(0)).otherwise(F.get(codes, i + j)) for j in range(1, CHAIN + 1)]
        near = F.get(anchored, i)
        for j in range(1, CHAIN + 1):
            near = near | F.coalesce(F.get(anchored, i - j), F.lit(False))
        return F.when(F.get(anchored, i) & ~F.get(anchored, i + 1), F.hash(F.get(codes, i), *after)).when(~near, F.get(codes, i))

    places = F.sequence(F.lit(0), F.size(codes) - 1)
    chains = F.array_compact(F.transform(places, sign))
    return (
        docs.withColumn("_codes", F.transform(
            F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), ""), lambda w: F.hash(w)))
        .withColumn("_anchored", F.transform(codes, lambda c: c.isin(*anchors)))
        .withColumn("_chains", F.when(F.size(codes) > 0, chains).otherwise(F.array().cast("array<int>")))
        .withColumn(into, F.sort_array(F.array_distinct(F.when(F.size("_chains") > 0, F.col("_chains")).otherwise(codes))))
        .drop("_codes", "_anchored", "_chains")
    )


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of two signature sets; two empty sets are equal, so their likeness is 1."""
    shared = F.size(F.array_intersect(a, b))
    return F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).otherwise(shared / (F.size(a) + F.size(b) - shared))


def next_smaller(ids: DataFrame) -> DataFrame:
    """For each distinct id, the next smaller one; for the smallest, the largest: (doc_id, next_id).

    Ids are sorted in ranges; only the first id of each range is compared across ranges.
    """
    spark_ids = ids.where("doc_id IS NOT NULL").distinct().repartitionByRange(F.desc("doc_id"))
    ranged = stored(spark_ids.withColumn("part", F.spark_partition_id()), "ordered_ids")
    firsts = ranged.groupBy("part").agg(F.max("doc_id").alias("first"))
    over = Window.orderBy("part")
    firsts = firsts.select(
        "part", F.coalesce(F.lead("first").over(over), F.max("first").over(Window.partitionBy(F.lit(1)))).alias("after"))
    own = Window.partitionBy("part").orderBy(F.desc("doc_id"))
    return ranged.withColumn("next_id", F.lead("doc_id").over(own)).join(F.broadcast(firsts), "part").select(
        "doc_id", F.coalesce("next_id", "after").alias("next_id"))


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Add columns ``next_...`` with values of the document with the next smaller id; the largest follows the smallest.

    Ids are unique.  Rows travel once, to the stretch of ids they belong to.
    The first document of each stretch also goes to the stretch before, whose
    last document it follows, so no join carries texts.  A stretch covers
    two to the power of ``STRETCH_BITS`` ids, so it never holds more documents; where ids lie
    further apart than that, every document travels twice.
    """
    stretch = F.shiftright("doc_id", STRETCH_BITS)
    firsts = stored(docs.groupBy(stretch.alias("stretch")).agg(F.max("doc_id").alias("doc_id")).select("doc_id"), "first_ids")
    guests = next_smaller(firsts).select(F.col("next_id").alias("doc_id"), stretch.alias("before"))
    places = F.array(F.struct(stretch.alias("stretch"), F.lit(False).alias("guest")), F.struct(F.col("before").alias("stretch"), F.lit(True).alias("guest")))
    placed = docs.join(if_small(stored(guests, "guest_ids"), 16), "doc_id", "left").withColumn(
        "place", F.explode(F.filter(places, lambda p: p["stretch"].isNotNull())))
    order = Window.partitionBy("place.stretch").orderBy("place.guest", F.desc("doc_id"))
    return placed.withColumns({f"next_{c}": F.lead(c).over(order) for c in columns}).where("NOT place.guest").drop("place", "before")


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text, of an edited version of it, and how alike it is to that and to the next document.

    The edited version has its second half replaced by the beginning of the
    next document's text, documents taken by descending id and the first
    after the last.  Equal texts have equal fingerprints.  NULL texts count
    as empty.  Rows that repeat both id and text give one row; further texts
    of an id and rows without one count as documents after the largest id.
    """
    docs = with_own_keys(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    docs = docs.select(F.col("key").alias("doc_id"), F.col("row.doc_id").alias("own_id"), "row.text")
    both = with_next(add_signatures(docs, "text", "signatures"), ["text", "signatures"])
    length = F.length("text")
    half = F.floor(length / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), length - half), F.substring("next_text", F.lit(1), half))
    both = both.select(
        "own_id", length.cast("long").alias("n_chars"), "signatures", edited.alias("edited"),
        likeness(F.col("signatures"), F.col("next_signatures")).alias("near_next"))
    return add_signatures(both, "edited", "edited_signatures").select(
        F.col("own_id").alias("doc_id"), "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        F.array_join(F.col("signatures").cast("array<string>"), " ").alias("fingerprint"),
        F.array_join(F.col("edited_signatures").cast("array<string>"), " ").alias("edited_fingerprint"),
        likeness(F.col("signatures"), F.col("edited_signatures")).alias("near_edited"),
        "near_next",
    )


def first_signatures(sets: DataFrame, percent: int) -> DataFrame:
    """The rarest signatures of each set, of which two sets as alike as ``percent`` always share one: (set_id, n, signature)."""
    members = sets.select("set_id", F.explode("signatures").alias("signature"))
    ranked = (
        members.join(members.groupBy("signature").agg(F.count(F.lit(1)).alias("held_by")), "signature")
        .groupBy("set_id").agg(F.array_sort(F.collect_list(F.struct("held_by", "signature"))).alias("ranked"))
        .withColumn("n", F.size("ranked"))
    )
    needed = F.expr(f"CAST(n - (n * {percent}L + 99) DIV 100 + 1 AS INT)")
    return ranked.select("set_id", "n", F.explode(F.slice("ranked", F.lit(1), needed)["signature"]).alias("signature"))


def similar_documents(queries: DataFrame, docs: DataFrame, percent: int = 80) -> DataFrame:
    """All documents whose signatures are at least ``percent`` alike to a query's: (query_id, doc_id, likeness).

    Sets are divided by length so that similar ones lie in the same or in
    neighbouring partitions.  There, only sets that share one of their
    rarest signatures and whose lengths allow the likeness are compared.
    Texts with equal signatures are compared once, however many they are.
    Texts without words are like nothing; rows with missing or repeated ids
    take part with the id they have; a query found in ``docs`` finds itself.
    """
    asked, given = (
        stored(add_signatures(side.select("doc_id", "text"), "text", "signatures").drop("text"), "signatures").where(F.size("signatures") > 0)
        for side in (queries, docs)
    )
    both = asked.select("signatures", F.lit(True).alias("asked")).unionByName(given.select("signatures", F.lit(False).alias("asked")))
    sets = stored(
        both.groupBy("signatures").agg(F.bool_or("asked").alias("asked"), F.bool_or(~F.col("asked")).alias("given"))
        .withColumn("set_id", F.monotonically_increasing_id()), "signature_sets")
    band = F.floor(F.log("n") / math.log(100 / percent)) if percent < 100 else F.col("n").cast("long")
    firsts = stored(first_signatures(sets, percent).withColumn("band", band), "first_signatures")
    left = firsts.join(sets.where("asked").select("set_id"), "set_id", "left_semi").select(
        F.col("set_id").alias("a"), F.col("n").alias("n_a"), "signature", F.explode(F.sequence(F.col("band") - 1, F.col("band") + 1)).alias("band"))
    right = firsts.join(sets.where("given").select("set_id"), "set_id", "left_semi").withColumnRenamed("set_id", "b")
    candidates = left.join(right, ["band", "signature"]).where(
        (100 * F.least("n", "n_a") >= percent * F.greatest("n", "n_a"))).select("a", "b").distinct()
    pairs = (
        candidates.join(sets.select(F.col("set_id").alias("a"), F.col("signatures").alias("of_a")), "a")
        .join(sets.select(F.col("set_id").alias("b"), F.col("signatures").alias("of_b")), "b")
        .withColumn("shared", F.size(F.array_intersect("of_a", "of_b")))
        .withColumn("joint", F.size("of_a") + F.size("of_b") - F.col("shared"))
        .where(100 * F.col("shared") >= percent * F.col("joint"))
    )
    return (
        pairs.select("of_a", "of_b", (F.col("shared") / F.col("joint")).alias("likeness"))
        .join(asked.select(F.col("doc_id").alias("query_id"), F.col("signatures").alias("of_a")), "of_a")
        .join(given.select("doc_id", F.col("signatures").alias("of_b")), "of_b")
        .select("query_id", "doc_id", "likeness")
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints and likenesses of the folder's ``documents``."""
    return fingerprint_documents(read_table(spark, folder, "documents"))
