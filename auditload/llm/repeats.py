"""Removing passages that appeared earlier in the corpus, window by window of twenty words.

Each window has a minimiser: the smallest hash among its short word
sequences.  Consecutive windows with the same minimiser form a run, so equal
windows always lie in runs of one minimiser.  Runs first meet as hashes:
where all words of two runs agree, the later one is a copy.  Only the first
run of each kind, and only where its minimiser has other kinds as well,
travels as a string.  Sorting the windows of these strings finds the first
place of each.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from auditload.llm import wordscan
from auditload.llm.tables import if_small, read_table, stored

WINDOW = 20
# Words in the sequences whose smallest hash is the minimiser.
GRAM = 7
# Documents whose windows are marked together, so that memory stays small whatever the batch.
DOCUMENTS = 1_000
# Undoes a multiplication by BASE.
INVERSE = np.uint64(pow(int(wordscan.BASE), -1, 1 << 64))
# Runs of one minimiser beyond which its windows go to buckets by their own words, so that no bucket grows with the corpus.
FREQUENT = 10_000


def _runs(words: wordscan.Words, window: int) -> tuple[np.ndarray, ...]:
    """Runs of consecutive windows with one minimiser.

    For each: text, first word in the text, windows, minimiser, a hash of all
    its words, and whether the text holds the minimiser's words again, perhaps
    in the same run.
    """
    hashes, at = words.hashes(), words.texts
    none = np.zeros(0, np.int64)
    if len(hashes) < window:
        return none, none, none, none, none, none.astype(bool)
    grams = np.zeros(len(hashes) - GRAM + 1, np.uint64)
    for j in range(GRAM):
        grams = grams * wordscan.BASE + hashes[j: len(grams) + j]
    grams = wordscan.mix(grams)
    owner = np.repeat(np.arange(len(at) - 1), np.diff(at))[: len(grams)]
    of_text = grams ^ wordscan.mix(owner)
    order = np.argsort(of_text)
    same = of_text[order[1:]] == of_text[order[:-1]]
    again = np.zeros(len(grams), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    spot = np.lib.stride_tricks.sliding_window_view(grams, window - GRAM + 1).argmin(axis=1)
    spot += np.arange(len(spot))
    least, owner = grams[spot], owner[: len(spot)]
    whole = np.arange(len(least)) + window <= at[owner + 1]
    first = np.flatnonzero(whole)
    if not len(first):
        return none, none, none, none, none, none.astype(bool)
    new = np.ones(len(first), bool)
    new[1:] = (least[first[1:]] != least[first[:-1]]) | (np.diff(first) != 1) | (owner[first[1:]] != owner[first[:-1]])
    begin = np.flatnonzero(new)
    text = owner[first[begin]]
    lead = first[begin]
    windows = np.diff(np.append(begin, len(first)))
    powers, inverse = (np.cumprod(np.full(len(hashes), x, np.uint64)) for x in (wordscan.BASE, INVERSE))
    total = np.append(np.uint64(0), np.cumsum(hashes * powers, dtype=np.uint64))
    code = wordscan.mix((total[lead + windows + window - 1] - total[lead]) * inverse[lead] + windows.astype(np.uint64))
    return text, lead - at[text], windows, least[lead].view(np.int64), code.view(np.int64), again[spot[lead]]


def _run_rows(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for words in wordscan.scan(batch.column("text")):
                text, start, windows, minimiser, code, again = _runs(words, window)
                yield pa.record_batch({
                    "again": again, "windows": windows.astype(np.int32), "start": start.astype(np.int32),
                    "doc_id": pa.array(ids[words.first + text], pa.int64()), "minimiser": minimiser, "code": code,
                })
    return run


def _pack(window: int):
    """The words of each run as one string, with its place; equal strings of a group of texts as one, at the first place.

    The windows of frequent minimisers go one by one, without a minimiser.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, runs = batch.column("doc_id").to_pylist(), batch.column("runs")
            for words in wordscan.scan(batch.column("text")):
                packed: dict[tuple[int | None, bytes], tuple[int, int]] = {}
                for k in range(len(words.texts) - 1):
                    own, doc = words.words(k), ids[words.first + k]
                    for r in runs[words.first + k].as_py():
                        start, windows = r["start"], r["windows"]
                        frequent = r["frequent"]
                        pieces = [(at, 1) for at in range(start, start + windows)] if frequent else [(start, windows)]
                        for at, length in pieces:
                            key = None if frequent else r["minimiser"], b" ".join(own[at: at + length + window - 1])
                            packed[key] = min(packed.get(key, (doc, at)), (doc, at))
                minimisers, strings = zip(*packed, strict=True) if packed else ((), ())
                docs, places = zip(*packed.values(), strict=True) if packed else ((), ())
                yield pa.record_batch({
                    "minimiser": pa.array(minimisers, pa.int64()), "packed": pa.array(strings, pa.binary()).cast(pa.string()),
                    "doc_id": pa.array(docs, pa.int64()), "start": pa.array(places, pa.int32()),
                })
    return run


def first_windows(packed: DataFrame, window: int) -> DataFrame:
    """The first place of every different window of the packed strings: (doc_id, start, windows).

    Strings go to the bucket of their minimiser, where equal windows meet and
    are sorted together; nothing travels again.  Windows that came alone have
    a bucket of their own words.  The only string of its bucket has no equal
    windows elsewhere, so unless it repeats one itself its windows stay one row.
    """
    def windows_of(words: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(words) - window + 1), lambda k: F.array_join(F.slice(words, k, window), " "))

    def entries(windows: Column) -> Column:
        whole = F.struct(F.concat_ws(" ", F.lit(""), "first.doc_id", "first.start").alias("words"), F.lit(0).alias("step"), F.size(windows).alias("windows"))
        each = F.transform(windows, lambda w, k: F.struct(w.alias("words"), k.alias("step"), F.lit(1).alias("windows")))
        alone = (F.col("strings") == 1) & (F.size(F.array_distinct(windows)) == F.size(windows))
        return F.when(alone, F.array(whole)).otherwise(each)

    def once(value: Column, use) -> Column:
        """use(value) with the value computed a single time."""
        return F.get(F.transform(F.array(value), use), F.lit(0))

    strings = packed.select(F.coalesce("minimiser", F.xxhash64("packed")).alias("bucket"), "packed", "doc_id", "start").repartition("bucket")
    strings = strings.groupBy("bucket", "packed").agg(F.min(F.struct("doc_id", "start")).alias("first")).withColumn(
        "strings", F.count(F.lit(1)).over(Window.partitionBy("bucket")))
    found = strings.select("bucket", "first", F.explode(once(F.split("packed", " "), lambda words: once(windows_of(words), entries))).alias("entry"))
    place = F.struct("first.doc_id", (F.col("first.start") + F.col("entry.step")).alias("start"), "entry.windows")
    return found.groupBy("bucket", "entry.words").agg(F.min(place).alias("place")).select("place.*")


def matching_runs(runs: DataFrame) -> DataFrame:
    """Runs that are copies of an earlier one, and those whose words must be compared with other runs of their minimiser.

    Adds ``copy`` and ``frequent``.  All is decided where the runs of a
    minimiser meet, on a few bytes for each.
    """
    bucket = Window.partitionBy("minimiser")
    kinds = (F.min("code").over(bucket) < F.max("code").over(bucket)) | F.max("again").over(bucket)
    earlier = Window.partitionBy("minimiser", "code").orderBy("doc_id", "start")
    return (
        runs.repartition("minimiser").withColumns({"runs": F.count(F.lit(1)).over(bucket), "compared": kinds}).where("runs > 1 OR compared")
        .withColumn("copy", F.rank().over(earlier) > 1).where("copy OR compared")
        .select("doc_id", "start", "windows", "minimiser", "copy", (F.col("runs") > FREQUENT).alias("frequent"))
    )


def _covered(lists: pa.ListArray, at: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` places lie in the lists' stretches (start, windows), when list i counts from place ``at[i]``."""
    stretches = lists.flatten()
    start = at[pc.list_parent_indices(lists).to_numpy()] + stretches.field("start").to_numpy()
    end = start + stretches.field("windows").to_numpy()
    return np.cumsum(np.bincount(start, minlength=size + 1) - np.bincount(end, minlength=size + 1))[:size] > 0


def _repeated_ranges(window: int):
    """Per document, the word ranges covered by its copied runs, and by its compared windows that are not the first of their kind."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(k, DOCUMENTS) for whole in batches for k in range(0, whole.num_rows, DOCUMENTS)):
            copies, runs, firsts = (batch.column(c) for c in ("copies", "runs", "firsts"))
            last = np.zeros(batch.num_rows, np.int64)
            for lists in (copies, runs):
                stretches = lists.flatten()
                ends = stretches.field("start").to_numpy().astype(np.int64) + stretches.field("windows").to_numpy()
                np.maximum.at(last, pc.list_parent_indices(lists).to_numpy(), ends)
            # The documents lie one behind the other, too far apart for a range to reach the next.
            places = np.append(0, np.cumsum(last + window + 1))
            size = int(places[-1])
            repeated = (_covered(copies, places, size) | _covered(runs, places, size)) & ~_covered(firsts, places, size)
            at = np.flatnonzero(repeated)
            new = np.diff(at, prepend=-window - 1) > window
            begin, end = at[new], at[np.append(new[1:], True)[: len(at)]] + window
            owner = np.searchsorted(places, begin, "right") - 1
            docs, first = np.unique(owner, return_index=True)
            ranges = pa.StructArray.from_arrays([pa.array(begin - places[owner]), pa.array(end - places[owner])], ["from", "to"])
            yield pa.record_batch({
                "doc_id": batch.column("doc_id").take(pa.array(docs)),
                "ranges": pa.ListArray.from_arrays(pa.array(np.append(first, len(owner)), pa.int32()), ranges),
            })
    return run


def repeated_ranges(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document with any, the word ranges [from, to) whose windows of words also start earlier in the corpus.

    Earlier means in a document with a smaller id, or before in the same one.
    Documents without such words are absent, as are rows without an id.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    runs = docs.mapInArrow(_run_rows(window), "again boolean, windows int, start int, doc_id bigint, minimiser bigint, code bigint")
    # Dealt by document before they are gathered, single rows take less room than partial lists.
    found = stored(
        matching_runs(runs).repartition("doc_id").groupBy("doc_id").agg(
            F.collect_list(F.when(F.col("copy"), F.struct("start", "windows"))).alias("copies"),
            F.collect_list(F.when(~F.col("copy"), F.struct("start", "windows", "minimiser", "frequent"))).alias("runs")),
        "matching_runs")
    compared = found.where(F.size("runs") > 0).select("doc_id", "runs")
    packed = docs.join(if_small(compared, 24 * F.size("runs") + 16), "doc_id").mapInArrow(
        _pack(window), "minimiser bigint, packed string, doc_id bigint, start int")
    firsts = first_windows(packed, window).repartition("doc_id").groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "windows")).alias("firsts"))
    return stored(
        found.join(firsts, "doc_id", "left")
        .mapInArrow(_repeated_ranges(window), "doc_id bigint, ranges array<struct<from: bigint, to: bigint>>"),
        "repeated_ranges",
    )


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words outside the ranges, joined by single spaces, with counts and a digest."""
    for batch in batches:
        ids, ranges = batch.column("doc_id"), batch.column("ranges")
        for words in wordscan.scan(batch.column("text")):
            totals, removed, kept = [], [], []
            for k in range(len(words.texts) - 1):
                own, rest, at = words.words(k), [], 0
                for r in ranges[words.first + k].as_py() or ():
                    rest += own[at: r["from"]]
                    at = r["to"]
                rest += own[at:]
                totals.append(len(own))
                removed.append(len(own) - len(rest))
                kept.append(b" ".join(rest))
            yield pa.record_batch({
                "doc_id": ids.slice(words.first, len(kept)),
                "n_words": pa.array(totals, pa.int64()), "n_removed": pa.array(removed, pa.int64()),
                "kept_sha256": [hashlib.sha256(x).hexdigest() for x in kept],
                "kept_text": pa.array(kept, pa.binary()).cast(pa.string()),
            })


def without_repeats(docs: DataFrame, window: int = WINDOW, ranges: DataFrame | None = None) -> DataFrame:
    """Every document's words without those in repeated windows: doc_id, n_words, n_removed, kept_sha256, kept_text.

    Words are runs of anything but ASCII white space and compare exactly.  NULL
    texts have no words.  Rows that repeat a document id must repeat its text.
    ``ranges`` may hold the repeated ranges if they are known already.
    """
    ranges = repeated_ranges(docs, window) if ranges is None else ranges
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.join(if_small(ranges, 16 * F.size("ranges") + 16), "doc_id", "left").mapInArrow(
        _cut, "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string, kept_text string")


def first_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of each of the folder's ``documents`` once repeated twenty-word windows are gone."""
    return without_repeats(read_table(spark, folder, "documents")).drop("kept_text")
