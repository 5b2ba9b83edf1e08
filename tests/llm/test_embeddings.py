"""Hard negatives and whitening against plain matrix versions, on vectors made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from auditload.llm import negatives, whitening

SCHEMA = "vec_id bigint, embedding array<float>, label int, slice string, anchor string, row string"


@pytest.fixture(scope="module")
def vectors():
    """A coarse grid of components gives many equal scores; some rows repeat, and some can't be used."""
    rng = np.random.default_rng(3)
    rows = [(i, (rng.integers(-3, 4, 9) / 8 + 0.5).tolist(), int(rng.integers(0, 3))) for i in range(160)]
    rows += [(200 + i, rows[7][1], i % 3) for i in range(12)]
    rows += [rows[10], rows[10], (20, rows[20][1], rows[20][2] + 1), (300, rows[1][1][:4], 1), (301, [], 1)]
    odd = [(400, None, 1), (410, [1.0, None], 1), (420, [float("nan")] * 9, 0), (430, [float("inf")] * 9, 2), (440, rows[0][1], None), (None, rows[0][1], 1)]
    return rows + odd


def frame(spark, rows):
    return spark.createDataFrame([(*r, "x", None, "y") for r in rows], SCHEMA)


def usable(rows):
    return [r for r in rows if None not in r and None not in r[1] and np.isfinite(r[1]).all()]


def padded(vector):
    return [*vector, *[0.0] * (9 - len(vector))]


def test_exact_scores_of_large_whole_numbers():
    rng = np.random.default_rng(1)
    a, b = rng.integers(-(2**27), 2**27, (7, 130)), rng.integers(-(2**27), 2**27, (5, 130))
    primes = negatives.primes_for(float(2**54 * 130))
    assert (negatives.exact_scores(a, b, primes) == a @ b.T).all()
    with pytest.raises(ValueError):
        negatives.primes_for(2.0**70)


@pytest.mark.parametrize("rows_per_slice", [1 << 16, 40])
def test_hard_negatives_match_a_full_ranking(spark, vectors, rows_per_slice, monkeypatch):
    monkeypatch.setattr(negatives, "SLICE_ROWS", rows_per_slice)
    monkeypatch.setattr(negatives, "BLOCK_ANCHORS", rows_per_slice // 4)
    monkeypatch.setattr(negatives, "SCORES_AT_ONCE", 500)
    first = {}
    for i, vector, label in sorted(usable(vectors), key=lambda r: (r[0], r[2])):
        first.setdefault(i, (np.floor(256 * np.array(padded(vector))).astype(int), label))
    expected = []
    for i, (vector, label) in first.items():
        if i % 10:
            continue
        ranked = sorted(((-int(vector @ v), j, other) for j, (v, other) in first.items() if j != i))
        for match, j, _ in [r for r in ranked if r[2] == label][:5]:
            near = [r for r in ranked if r[2] != label and -50 * match <= -100 * r[0] <= -95 * match][:3]
            expected += [(i, j, rank, k, -match, -score) for rank, (score, k, _) in enumerate(near, 1)]
    got = negatives.mine_hard_negatives(frame(spark, vectors), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == sorted(expected)


def test_hard_negatives_without_rows_or_anchors(spark, vectors):
    assert negatives.mine_hard_negatives(frame(spark, []), F.lit(True)).count() == 0
    assert negatives.mine_hard_negatives(frame(spark, vectors), F.lit(None).cast("boolean")).count() == 0


@pytest.mark.parametrize(("offset", "shortest"), [(1_000_000, 9), (0, 0)])
def test_whitening_matches_a_plain_projection(spark, vectors, offset, shortest):
    """Whole numbers far from zero lose no precision; without the offset, short vectors take part too."""
    finite = [r for r in vectors if r[0] is not None and r[1] is not None and None not in r[1] and np.isfinite(r[1]).all()]
    kept = [(r[0], [int(8 * v) + offset for v in r[1]]) for r in finite if len(r[1]) >= shortest]
    rows = [(i, v, "x") for i, v in kept] + [(500, None, "x"), (501, [1, None], "x"), (None, kept[0][1], "x")]
    result = whitening.whiten(spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>, row string"), components=6)
    x = np.array([padded(v) for _, v in kept])
    apart = x - x.mean(0)
    variance, directions = np.linalg.eigh(apart.T @ apart / len(x))
    order = np.argsort(-variance)[:6]
    expected = apart @ directions[:, order] / np.sqrt(variance[order])
    got = sorted((r.vec_id, r.vector, r.whitened) for r in result.rows.collect())
    wanted = sorted(zip([i for i, _ in kept], [[int(e) for e in row] for row in x], expected.tolist(), strict=True))
    assert [r[:2] for r in got] == [r[:2] for r in wanted]
    got, wanted = np.array([r[2] for r in got]), np.array([r[2] for r in wanted])
    assert np.abs(got * np.sign((got * wanted).sum(0)) - wanted).max() < 1e-8
    assert result.count == len(x) and result.sums == x.sum(0).astype(int).tolist()
    assert np.allclose(result.explained, variance[order] / variance.sum(), rtol=1e-8)
    assert result.identity_error < 1e-9


def test_whitening_without_rows_or_variance(spark, vectors):
    given = frame(spark, vectors).withColumnRenamed("embedding", "vector")
    assert whitening.whiten(given.where("false")) is None
    assert whitening.whiten(given.where("vec_id BETWEEN 400 AND 430")) is None
    assert whitening.whiten(given.where("vec_id BETWEEN 200 AND 211")) is None
    line = given.where("vec_id < 3").withColumn("vector", F.array(F.lit(2), F.col("vec_id"), F.lit(5)))
    assert len(whitening.whiten(line).explained) == 1
