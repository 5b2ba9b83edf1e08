"""Judging document quality by rules that vote, weighed by how far they can be trusted.

Each rule votes good, bad or abstains.  No rule decides alone: expectation
maximisation over the vote patterns of the whole corpus estimates how often
each rule is right on good and on bad documents, and a document's posterior
probability of being good follows from its votes.  Hard minimum requirements
(length, repeated word sequences) still reject a document whatever the votes.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auditload.llm.tables import WORD, read_table, stored

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
ITERATIONS = 25

# Votes as column expressions over the counts: 1 good, 0 bad, NULL abstains.  A rule only ever votes one way.
# Vocabulary grows with a power of the length, so the ratio of their logarithms suits texts of any length.
RULES = {
    "symbols": "CASE WHEN n_symbols * 5 > n_words THEN 0 END",
    "word_length": "CASE WHEN word_chars < 2 * n_words OR word_chars > 14 * n_words THEN 0 END",
    "repeated_lines": "CASE WHEN n_dup_lines >= 3 AND n_dup_lines * 10 > 3 * n_lines THEN 0 END",
    "repeated_words": "CASE WHEN n_repeat_words * 100 > 15 * n_words THEN 0 END",
    "vocabulary": "CASE WHEN LN(n_distinct) < 0.6 * LN(n_words) THEN 0 END",
    "prose": "CASE WHEN n_symbols * 20 <= n_words AND word_chars BETWEEN 3 * n_words AND 10 * n_words"
             " AND n_repeat_words * 100 <= 15 * n_words AND (n_dup_lines < 3 OR n_dup_lines * 10 <= 3 * n_lines)"
             " THEN 1 END",
}
# Starting rates at which a rule votes on good and on bad documents, by the way it votes.
START = {"prose": (0.95, 0.2)}
START_BAD_VOTER = (0.01, 0.25)


def text_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts the rules read, in a struct column ``_counts``; NULL texts count as empty.

    Repeated windows of five words are found by 64-bit hash.  Most texts repeat
    none, which counting distinct windows shows at once; only the others are
    sorted to find the starts of repeated windows, whose covered words are then
    added up.  Each step is a projection of its own, so none is computed twice.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    k = REPEAT_WINDOW
    windows = F.transform(
        F.sequence(F.lit(0), F.size("_hashes") - k),
        lambda i: F.xxhash64(*[F.get(F.col("_hashes"), i + j) for j in range(k)]),
    )
    placed = F.array_sort(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def hash_at(n: Column) -> Column:
        return F.get(F.col("_placed"), n)["h"]

    repeated = F.filter("_placed", lambda x, n: hash_at(n - 1).eqNullSafe(x["h"]) | hash_at(n + 1).eqNullSafe(x["h"]))
    steps = F.transform("_starts", lambda s, n: F.least(F.get(F.col("_starts"), n + 1) - s, F.lit(k)))
    return (
        docs.withColumn("_words", F.array_remove(F.split(body, r"[\x20\x09-\x0D]+"), ""))
        .withColumn("_lines", F.filter(F.split(body, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]")))
        .withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w)))
        .withColumn("_windows", F.when(F.size("_hashes") >= k, windows).otherwise(F.array().cast("array<bigint>")))
        .withColumn("_repeats", F.size(F.array_distinct("_windows")) < F.size("_windows"))
        .withColumn("_placed", F.when(F.col("_repeats"), placed))
        .withColumn("_starts", F.when(F.col("_repeats"), F.array_sort(F.transform(repeated, lambda x: x["i"]))))
        .withColumn("_counts", F.struct(
            F.size("_words").cast("long").alias("n_words"),
            F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
            F.length(F.regexp_replace(body, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
            (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
            F.when(F.col("_repeats"), F.aggregate(steps, F.lit(0), lambda a, b: a + b)).otherwise(0)
            .cast("long").alias("n_repeat_words"),
            F.size("_lines").cast("long").alias("n_lines"),
            F.size(F.array_distinct("_hashes")).cast("long").alias("n_distinct"),
        ))
        .drop("_words", "_lines", "_hashes", "_windows", "_repeats", "_placed", "_starts")
    )


def _posterior(prior: float, rates: dict[str, tuple[float, float]]) -> Column:
    """Probability that a document is good, from which rules voted and their rates on good and bad documents."""
    score = F.lit(math.log(prior / (1 - prior)))
    for rule, (good, bad) in rates.items():
        voted, silent = math.log(good / bad), math.log((1 - good) / (1 - bad))
        score = score + F.when(F.col(rule).isNotNull(), voted).otherwise(silent)
    return 1 / (1 + F.exp(-score))


def learn_rates(votes: DataFrame) -> tuple[float, dict[str, tuple[float, float]]]:
    """Estimate the share of good documents and how often each rule votes on good and on bad ones.

    ``votes`` has one row per vote pattern with its number of documents ``n``:
    at most two to the power of the number of rules, whatever the corpus.
    Every step is one aggregation over that table.  Two pseudo-documents at
    the starting rates keep the rates away from 0 and 1.
    """
    start = {rule: START.get(rule, START_BAD_VOTER) for rule in RULES}
    prior, rates = 0.85, start
    for _ in range(ITERATIONS):
        p, n = F.col("_p"), F.col("n")
        voted = [
            F.sum(F.when(F.col(rule).isNotNull(), n * share).otherwise(0.0)).alias(f"{rule}_{side}")
            for rule in RULES for side, share in (("good", p), ("bad", 1 - p))
        ]
        row = votes.withColumn("_p", _posterior(prior, rates)).agg(F.sum(n * p).alias("good"), F.sum(n).alias("all"), *voted).first()
        if not row["all"]:
            break
        good, bad = row["good"], row["all"] - row["good"]
        before, prior = (prior, rates), (good + 1.7) / (row["all"] + 2)
        rates = {
            rule: ((row[f"{rule}_good"] + 2 * g) / (good + 2), (row[f"{rule}_bad"] + 2 * b) / (bad + 2))
            for rule, (g, b) in start.items()
        }
        moved = [abs(x - y) for rule in RULES for x, y in zip(rates[rule], before[1][rule], strict=True)]
        if max(moved) < 1e-4:
            break
    return prior, rates


def judge_quality(docs: DataFrame, text: str = "text", carry: list[str] | None = None) -> DataFrame:
    """Judge every document: its columns in a struct ``row``, its counts, ``base_failed``, ``quality`` and ``kept``.

    ``carry`` names the columns kept in ``row`` (all by default).  ``quality``
    is the posterior probability of being good and ``kept`` is true from 0.5
    on, unless a minimum requirement failed.  Texts that are NULL or empty
    fail on length; repeated rows are judged alike; an empty table gives none.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in (carry or docs.columns)])
    counted = text_counts(docs.select(row.alias("row"), F.col(text).alias("_text")), "_text").select("row", "_counts.*")
    judged = stored(counted.select("*", *[F.expr(vote).alias(rule) for rule, vote in RULES.items()]), "quality_votes")
    patterns = judged.groupBy(*RULES).agg(F.count(F.lit(1)).alias("n"))
    rates = learn_rates(stored(patterns.coalesce(1), "quality_patterns"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return (
        judged.withColumn("base_failed", failed)
        .withColumn("quality", _posterior(*rates))
        .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5))
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts, posterior and verdict of every document of the folder's ``documents`` table."""
    judged = judge_quality(read_table(spark, folder, "documents"), carry=["doc_id"])
    return judged.select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "quality", *RULES,
    )
