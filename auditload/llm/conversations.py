"""Rendering logged conversations as chat text, without the snapshots that longer logs repeat.

Chat services often log a conversation again after every turn, so most logged
conversations are beginnings of longer ones.  A rolling hash over the turns
identifies each beginning; a conversation whose whole hash is the hash of
another's proper beginning is dropped, and of equal ones the smallest id stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from auditload.llm.tables import if_small, read_table, stored

# Turns rendered into one text; a longer conversation gives several parts, so no row grows without bound.
PART_TURNS = 1000


def turn_chains(turns: DataFrame) -> DataFrame:
    """Per conversation and position, two 64-bit hashes of all turns up to there, and the number of turns.

    A turn's hash covers its position, role and text; combining them by
    exclusive or gives the hash of a beginning without carrying its text.
    Rows repeated exactly count once; turns with one number are ordered by content.
    """
    def said(seed: int):
        return F.xxhash64(F.lit(seed), F.col("role").isNull(), "role", F.col("text").isNull(), "text")

    order = Window.partitionBy("conv_id").orderBy("turn", "a", "b")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    return (
        turns.select("conv_id", "turn", said(1).alias("a"), said(2).alias("b"))
        .distinct()
        .withColumn("position", F.row_number().over(order))
        .withColumn("a", F.xxhash64("position", "a"))
        .withColumn("b", F.xxhash64("position", "b"))
        .select(
            "conv_id", "position",
            F.bit_xor("a").over(so_far).alias("chain_a"),
            F.bit_xor("b").over(so_far).alias("chain_b"),
            F.count(F.lit(1)).over(Window.partitionBy("conv_id")).alias("n_turns"),
        )
    )


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """Ids of the conversations that begin no longer one, with their turns and how often they were logged whole."""
    chains = stored(turn_chains(turns), "turn_chains")
    whole = (
        chains.where("position = n_turns")
        .groupBy("chain_a", "chain_b", "n_turns")
        .agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_logged"))
    )
    beginnings = chains.where("position < n_turns").select("chain_a", "chain_b").distinct()
    return whole.join(beginnings, ["chain_a", "chain_b"], "left_anti").select("conv_id", "n_turns", "n_logged")


def render_conversations(turns: DataFrame) -> DataFrame:
    """Chat text of every maximal conversation: conv_id, part, n_turns, n_logged, chat.

    Each turn reads ``<|im_start|>role``, its text and ``<|im_end|>``; such
    marks inside a text are broken up.  A NULL role is written ``unknown`` and a
    NULL text as nothing.  Rows without a conversation id are left out.
    """
    turns = turns.where(F.col("conv_id").isNotNull()).select("conv_id", "turn", "role", "text")
    kept = stored(maximal_conversations(turns), "maximal_conversations")
    place = Window.partitionBy("conv_id").orderBy("turn", F.xxhash64("role", "text"))
    said = F.concat(
        F.lit("<|im_start|>"), F.coalesce("role", F.lit("unknown")), F.lit("\n"),
        F.regexp_replace(F.coalesce("text", F.lit("")), r"<\|(im_(?:start|end))\|>", "< |$1| >"), F.lit("<|im_end|>\n"),
    )
    return (
        turns.distinct().join(if_small(kept, 24), "conv_id")
        .withColumn("place", F.row_number().over(place))
        .groupBy("conv_id", F.floor((F.col("place") - 1) / PART_TURNS).alias("part"), "n_turns", "n_logged")
        .agg(F.array_sort(F.collect_list(F.struct("place", said.alias("said")))).alias("said"))
        .withColumn("chat", F.array_join(F.col("said.said"), ""))
        .drop("said")
    )


def chat_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Chat text of the maximal conversations of the folder's ``conversations`` table."""
    return render_conversations(read_table(spark, folder, "conversations"))
