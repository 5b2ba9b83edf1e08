"""Mixing sources to target weights by repeating documents.

Every source gets a rate: how often its documents should appear on average so
that the source makes up its target share of the mixture's characters.  A
document appears as often as a Poisson draw with that mean says, drawn by
inverting the distribution at a hash of its id, so the same document is
always drawn alike and no partition waits for another.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auditload.llm.tables import if_small, read_table, stored, with_row_hash

# Without given weights a source's target share is its size to this power, which lifts small sources.
SMOOTHING = 0.5


def source_rates(sizes: DataFrame, weights: Mapping[str, float] | None = None, passes: float = 1.0) -> DataFrame:
    """Per source of (source, size), the mean number of times its documents appear.

    ``passes`` is the mixture's length in multiples of the corpus.  With
    ``weights``, sources they don't name get none; without any, shares are smoothed sizes.
    """
    if weights is None:
        share = F.pow(F.col("size").cast("double"), F.lit(SMOOTHING))
    else:
        pairs = [F.lit(x) for name, weight in weights.items() for x in (name, float(weight))]
        share = F.coalesce(F.create_map(*pairs)[F.col("source")], F.lit(0.0)) if pairs else F.lit(0.0)
    sizes = sizes.where("size > 0").withColumn("share", share)
    total = sizes.agg(F.sum("size"), F.sum("share")).first()
    scale = passes * (total[0] or 0) / (total[1] or 1)
    return sizes.select("source", (F.col("share") * scale / F.col("size")).alias("rate"))


def _cumulative(rate: Column) -> Column:
    """Poisson probabilities of at most 0, 1, 2 ... appearances, as far as they differ from 1."""
    last = F.ceil(rate + 12 * F.sqrt(rate) + 20).cast("int")
    start = F.struct((-rate).alias("log_p"), F.array(F.exp(-rate)).alias("at_most"))

    def step(done: Column, k: Column) -> Column:
        log_p = done["log_p"] + F.log(rate) - F.log(k.cast("double"))
        more = F.element_at(done["at_most"], -1) + F.exp(log_p)
        return F.struct(log_p.alias("log_p"), F.concat(done["at_most"], F.array(more)).alias("at_most"))

    return F.aggregate(F.sequence(F.lit(1), last), start, step, lambda done: done["at_most"])


def mix_sources(
    docs: DataFrame, weights: Mapping[str, float] | None = None, passes: float = 1.0, seed: int = 0,
) -> DataFrame:
    """Repeat documents to the target weights and shuffle the result globally.

    Returns the columns of ``docs``; a document drawn three times is three
    equal rows, one drawn zero times is absent.  NULL is a source like any
    other, and documents of a source without any text are absent.  Draws and
    order are a function of the seed and the id; rows that share an id or have
    none are drawn each on their own, by their place in the input.
    """
    row = with_row_hash(docs, F.lit(seed)).select("row", F.col("row.source").alias("of"), F.col("hash").alias("draw"))
    sizes = docs.groupBy("source").agg(F.sum(F.length("text")).cast("long").alias("size"))
    rates = source_rates(stored(sizes, "source_sizes"), weights, passes).where("rate > 0")
    rates = stored(rates.withColumn("at_most", _cumulative(F.col("rate"))), "source_rates")
    rates = if_small(rates, F.coalesce(F.octet_length("source"), F.lit(0)) + 8 * F.size("at_most") + 24)
    chance = F.shiftrightunsigned("draw", 11) / F.lit(float(1 << 53))
    key = F.xxhash64(F.lit(seed + 1), "draw", "copy")
    return (
        row.join(rates, F.col("of").eqNullSafe(F.col("source")))
        .withColumn("chance", chance)
        .withColumn("times", F.size(F.filter("at_most", lambda p: p <= F.col("chance"))))
        .where("times > 0")
        .select("row", "draw", F.explode(F.sequence(F.lit(1), F.col("times"))).alias("copy"))
        .withColumn("key", key)
        .repartition("key").sortWithinPartitions("key")
        .select("row.*")
    )


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """One pass over the folder's ``documents``, with small sources repeated and large ones thinned."""
    return mix_sources(read_table(spark, folder, "documents"))
