"""Cutting a corpus into shards of bounded size by extendible hashing.

A shard is the documents whose hash starts with certain bits.  All shards
begin with the same number of bits; only those over the byte limit are split
on the next bit, again and again until each fits.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auditload.llm.tables import if_small, read_table, stored, with_row_hash

SHARD_BYTES = 64 << 20
# Bits by which one pass over the sizes can split; buckets still too large get another pass.
BITS_A_PASS = 6


def _prefix(bits: Column | int) -> Column:
    """The first bits of the hash, as a number; no bits give 0."""
    bits = F.lit(bits) if isinstance(bits, int) else bits
    return F.when(bits == 0, F.lit(0).cast("long")).otherwise(F.expr("shiftrightunsigned(hash, 64 - bits)"))


def shard_directory(sizes: DataFrame, limit: int) -> tuple[DataFrame, int]:
    """The shards for (hash, bytes) rows: bits, prefix, bytes, documents; and the fewest bits any has.

    A bucket is a shard when it fits and the bucket it was split from did
    not.  One that holds a single hash can't be split and is a shard of its
    own, whatever its size.
    """
    total = sizes.agg(F.sum("bytes")).first()[0] or 0
    first = max(0, math.ceil(math.log2(max(1, total / limit))))
    depth, rest, found = first, sizes, None
    while depth <= 64:
        last = min(64, depth + BITS_A_PASS)
        buckets = stored(
            rest.withColumn("bits", F.lit(last)).groupBy(_prefix(F.col("bits")).alias("cell"))
            .agg(F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("documents"),
                 F.min("hash").alias("low"), F.max("hash").alias("high"))
            .withColumn("bits", F.explode(F.sequence(F.lit(depth), F.lit(last))))
            .groupBy("bits", F.expr(f"shiftrightunsigned(cell, {last} - bits)").alias("prefix"))
            .agg(F.sum("bytes").alias("bytes"), F.sum("documents").alias("documents"),
                 F.min("low").alias("low"), F.max("high").alias("high"))
            .withColumn("leaf", (F.col("bytes") <= limit) | (F.col("low") == F.col("high"))),
            "shard_buckets",
        )
        parents = buckets.where("NOT leaf").select((F.col("bits") + 1).alias("bits"), F.col("prefix").alias("parent"))
        shards = buckets.where("leaf").withColumn("parent", F.shiftrightunsigned("prefix", 1))
        shards = shards.join(parents, ["bits", "parent"], "left_semi").unionByName(shards.where(F.col("bits") == depth))
        shards = shards.select("bits", "prefix", "bytes", "documents")
        found = shards if found is None else found.unionByName(shards)
        large = buckets.where(~F.col("leaf") & (F.col("bits") == last)).select(F.col("prefix").alias("cell"))
        if last == 64 or not large.head(1):
            break
        rest = rest.withColumn("bits", F.lit(last)).withColumn("cell", _prefix(F.col("bits"))).join(large, "cell", "left_semi")
        rest = stored(rest.select("hash", "bytes"), "shard_rest")
        depth = last + 1  # the halves of the buckets just found too large
    return stored(found.distinct(), "shard_directory"), first


def shard_documents(docs: DataFrame, limit: int = SHARD_BYTES) -> DataFrame:
    """Put every document into a shard: its columns in ``row``, the shard's bits and its size, shards kept together.

    ``shard`` is the string of hash bits all its documents share ("" when one
    shard holds everything).  Sizes are the texts' UTF-8 bytes; a NULL text
    has none.  Rows with a missing or repeated id have hashes of their own, so
    only a shard of a single row can exceed the limit.
    """
    keyed = with_row_hash(docs).withColumn("bytes", F.coalesce(F.octet_length("row.text"), F.lit(0)).cast("long"))
    directory, first = shard_directory(stored(keyed.select("hash", "bytes"), "shard_sizes"), limit)
    root = F.expr(f"shiftrightunsigned(prefix, bits - {first})")
    shard = F.when(F.col("bits") == 0, "").otherwise(F.expr("right(lpad(bin(prefix), 64, '0'), bits)"))
    entries = directory.withColumn("root", root).groupBy("root").agg(
        F.collect_list(F.struct("bits", "prefix", shard.alias("shard"), "bytes", "documents")).alias("entries"))
    entries = if_small(stored(entries, "shard_entries"), 96 * F.size("entries") + 8)
    matches = F.filter("entries", lambda e: F.when(e["bits"] == 0, True).otherwise(
        F.call_function("shiftrightunsigned", F.col("hash"), 64 - e["bits"]) == e["prefix"]))
    return (
        keyed.withColumn("bits", F.lit(first)).withColumn("root", _prefix(F.col("bits"))).drop("bits", "bytes")
        .join(entries, "root")
        .withColumn("entry", F.get(matches, F.lit(0)))
        .select("row", F.col("entry.shard").alias("shard"), F.col("entry.bytes").alias("shard_bytes"),
                F.col("entry.documents").alias("shard_documents"))
        .repartition("shard")
    )


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of the folder's ``documents`` with its shard."""
    sharded = shard_documents(read_table(spark, folder, "documents"))
    return sharded.select("row.*", "shard", "shard_bytes", "shard_documents")
