"""Hard negatives for contrastive training: rows of another label that score almost as high as a true match.

Vectors are turned into whole numbers, so scores are exact and ties are real
ties.  Score matrices come from residue arithmetic: the components modulo a
few primes are multiplied in single precision, where every sum stays below
2**24 and is therefore exact, and the scores are put together again from
their residues.  The number of primes follows from the largest vector.

Anchors and rows are dealt to blocks by the hash of their id, and every block
of anchors meets every slice of rows in a task of its own.  A task returns
only the best rows per anchor, and a window over those picks the final ones.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditload.llm.tables import stored
from auditload.llm.vectors import as_matrix, is_finite

# Primes whose balanced residues, at most 510 in size, allow exact single-precision sums over 64 columns.
PRIMES = (1021, 1019, 1013, 1009, 997, 991, 983)
EXACT_COLUMNS = 64
# Rows and anchors that one task holds at most, and scores that it computes at a time.
SLICE_ROWS = 1 << 16
BLOCK_ANCHORS = 1 << 16
SCORES_AT_ONCE = 1 << 21
NOTHING = np.iinfo(np.int64).min

_POSITIVE = "anchor_id long, positive_id long, positive_score long"
_NEGATIVE = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"


def primes_for(bound: float) -> tuple[int, ...]:
    """Primes enough to tell apart all scores from -bound to bound."""
    for count in range(1, len(PRIMES) + 1):
        if math.prod(PRIMES[:count]) > 4 * bound:
            return PRIMES[:count]
    raise ValueError("vectors are too large: their scores don't fit a 64-bit integer")


def _balanced(values: np.ndarray, prime: int) -> np.ndarray:
    """Residues from -(prime - 1) / 2 to (prime - 1) / 2."""
    half = prime // 2
    return (values + half) % prime - half


def exact_scores(left: np.ndarray, right: np.ndarray, primes: tuple[int, ...]) -> np.ndarray:
    """Inner products of all rows of two whole-number matrices."""
    total = np.zeros((len(left), len(right)), np.int64)
    modulus = 1
    for prime in primes:
        a, b = (_balanced(m, prime).astype(np.float32) for m in (left, right))
        residue = np.zeros(total.shape, np.int64)
        for k in range(0, a.shape[1], EXACT_COLUMNS):
            residue += (a[:, k: k + EXACT_COLUMNS] @ b[:, k: k + EXACT_COLUMNS].T).astype(np.int64)
        digit = _balanced((residue - total) % prime * pow(modulus, -1, prime), prime)
        total += digit * modulus
        modulus *= prime
    return total


def _best(scores: np.ndarray, allowed: np.ndarray, count: int):
    """Per matrix row the ``count`` highest allowed scores, earlier columns first among equals: (rows, columns) by rank."""
    left = np.where(allowed, scores, NOTHING)
    rows = np.arange(len(left))
    for _ in range(min(count, left.shape[1])):
        column = left.argmax(axis=1)
        there = left[rows, column] != NOTHING
        yield rows[there], column[there]
        left[rows, column] = NOTHING


class _Rows:
    """Ids, labels and whole-number vectors of a group of rows in id order, one row per id."""

    def __init__(self, table: pa.Table, width: int, scale: int):
        ids = table["vec_id"].to_numpy()
        labels = table["label"].to_numpy()
        vectors = np.floor(as_matrix(table["vector"], width) * scale).astype(np.int64)
        order = np.lexsort((*vectors.T[::-1], labels, ids)) if len(np.unique(ids)) < len(ids) else np.argsort(ids)
        first = np.ones(len(order), bool)
        first[1:] = ids[order][1:] != ids[order][:-1]
        self.order = order[first]
        self.ids, self.labels, self.vectors = ids[self.order], labels[self.order], vectors[self.order]


def _pieces(anchors: _Rows, rows: _Rows, primes):
    """Scores of some anchors at a time against all rows."""
    step = max(1, SCORES_AT_ONCE // max(1, len(rows.ids)))
    for at in range(0, len(anchors.ids), step):
        part = slice(at, at + step)
        yield part, exact_scores(anchors.vectors[part], rows.vectors, primes)


def _table(parts: list[list[np.ndarray]], names: tuple[str, ...]) -> pa.Table:
    columns = zip(*parts, strict=True) if parts else [[np.zeros(0, np.int64)]] * len(names)
    return pa.table({name: np.concatenate(c).astype(np.int64) for name, c in zip(names, columns, strict=True)})


def _slices(n: int) -> int:
    """Slices of rows: enough to keep a small cluster busy, none larger than a task may hold."""
    return max(1, min(64, n // 2048), -(-n // SLICE_ROWS))


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                        lowest: int = 50, highest: int = 95, scale: int = 256) -> DataFrame:
    """For each anchor and each of its best matches, rows of another label that score nearly as high.

    ``vectors`` has vec_id, label and embedding; other columns don't matter.
    Every component becomes floor(scale * component), and a score is the inner
    product of two such vectors.  An anchor's positives are the ``positives``
    other rows of its label with the highest scores; a negative's score is
    ``lowest`` to ``highest`` percent of the positive's.  Equal scores rank by
    id.  Rows without an id, a label or a vector of finite numbers take no
    part.  Of rows that share an id only the one with the smallest label, then
    the smallest vector, takes part.  Short vectors count as ending in zeros.
    No anchors or no rows give no result rows.
    """
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & is_finite("embedding")).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
        F.col("embedding").alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + F.pow(F.abs(x.cast("double")) * scale + 1, F.lit(2)))
    facts = rows.agg(F.count(F.lit(1)).alias("n"), F.count_if("anchor").alias("anchors"), F.max(F.size("vector")).alias("width"),
                     F.max(length).alias("bound")).first()
    width, primes = facts["width"] or 0, primes_for(facts["bound"] or 0.0)
    slices, blocks = _slices(facts["n"]), max(1, -(-facts["anchors"] // BLOCK_ANCHORS))

    def dealt(df: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        """Each row in its own part, once for every part of the other side."""
        part = F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")
        return df.withColumn(own, part).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))

    anchors = rows.where("anchor").drop("anchor")
    each_slice = dealt(rows.drop("anchor"), "slice", slices, "block", blocks).groupBy("block", "slice")

    def best_matches(left: pa.Table, right: pa.Table) -> pa.Table:
        a, r, found = _Rows(left, width, scale), _Rows(right, width, scale), []
        for part, scores in _pieces(a, r, primes):
            ids = a.ids[part]
            allowed = (a.labels[part][:, None] == r.labels) & (ids[:, None] != r.ids)
            found += [[ids[i], r.ids[j], scores[i, j]] for i, j in _best(scores, allowed, positives)]
        return _table(found, ("anchor_id", "positive_id", "positive_score"))

    matches = dealt(anchors, "block", blocks, "slice", slices).groupBy("block", "slice").cogroup(each_slice).applyInArrow(best_matches, _POSITIVE)
    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    matches = matches.withColumn("place", F.row_number().over(order)).where(F.col("place") <= positives)
    matches = matches.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("matches"))
    matched = stored(anchors.join(matches.withColumnRenamed("anchor_id", "vec_id"), "vec_id").select(
        *anchors.columns, F.col("matches.positive_id").alias("positive_ids"), F.col("matches.positive_score").alias("positive_scores")), "matches")

    def near_misses(left: pa.Table, right: pa.Table) -> pa.Table:
        a, r, found = _Rows(left, width, scale), _Rows(right, width, scale), []
        taken = left.take(pa.array(a.order))
        counts = taken["positive_ids"].combine_chunks().value_lengths().to_numpy(zero_copy_only=False)
        ids, values = (taken[c].combine_chunks().flatten().to_numpy() for c in ("positive_ids", "positive_scores"))
        first = np.cumsum(counts) - counts
        for part, scores in _pieces(a, r, primes):
            other = a.labels[part][:, None] != r.labels
            for rank in range(int(counts[part].max(initial=0))):
                have = np.flatnonzero(counts[part] > rank)
                at = first[part][have] + rank
                low, high = -_share(-values[at], lowest), _share(values[at], highest)
                mine = scores[have]
                allowed = other[have] & (mine >= low[:, None]) & (mine <= high[:, None])
                found += [[a.ids[part][have][i], ids[at][i], values[at][i], r.ids[j], mine[i, j]] for i, j in _best(mine, allowed, negatives)]
        return _table(found, ("anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"))

    misses = dealt(matched, "block", blocks, "slice", slices).groupBy("block", "slice").cogroup(each_slice).applyInArrow(near_misses, _NEGATIVE)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return misses.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def _share(scores: np.ndarray, percent: int) -> np.ndarray:
    """Whole part of so many percent of each score, rounded down, without leaving 64 bits."""
    return scores // 100 * percent + scores % 100 * percent // 100
