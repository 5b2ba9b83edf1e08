"""Reading document tables, keeping intermediate results, and joins that broadcast only a measured small side."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auditload.operators.numbering import dense_number
from auditload.session import new_run_folder
from auditload.sources.tables import table_path

# Largest side sent whole to every executor, by its measured size.
BROADCAST_BYTES = 32 << 20

# One word: a run of anything but space, tab, line feed, vertical tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write rows to a new folder under the shared checkpoint folder and read them back.

    Cuts the lineage like a checkpoint, but compressed, with column pruning
    and with a size that later joins can plan by.
    """
    spark = df.sparkSession
    path = new_run_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def if_small(side: DataFrame, row_bytes: Column | int) -> DataFrame:
    """The side marked for broadcast when its measured bytes are within the limit, else unchanged.

    Without the mark Spark joins by shuffling both sides, splitting skewed partitions.
    """
    width = F.lit(row_bytes) if isinstance(row_bytes, int) else row_bytes
    total = side.agg(F.sum(width.cast("long"))).first()[0] or 0
    return F.broadcast(side) if total <= BROADCAST_BYTES else side


def with_own_keys(docs: DataFrame) -> DataFrame:
    """Every document once, as (key, row): its columns in ``row`` and a key of its own, its id where that is unique.

    Rows that repeat both id and text are one document.  Where an id stands
    for several texts, the smallest text keeps it as key; the others, and
    rows without an id, get keys above the largest id.
    """
    ids = docs.agg(F.max("doc_id").cast("long").alias("largest"), F.count_if(F.col("doc_id").isNull()).alias("missing")).first()
    repeated = stored(
        docs.where("doc_id IS NOT NULL").groupBy(F.col("doc_id").cast("long").alias("key")).agg(F.count(F.lit(1)).alias("n"))
        .where("n > 1").select("key"), "repeated_ids")
    keyed = docs.select(F.col("doc_id").cast("long").alias("key"), as_row(docs))
    if not ids["missing"] and not repeated.head(1):
        return keyed
    side = if_small(repeated, 8)
    several = stored(
        keyed.join(side, "key", "left_semi").withColumn("text", F.col("row.text")).dropDuplicates(["key", "text"]), "repeated_documents")
    least = several.groupBy("key").agg(F.min("text").alias("least"))
    several = several.join(least, "key").withColumn("own", F.col("text").eqNullSafe(F.col("least")))
    others = several.where("NOT own").select("row").unionByName(keyed.where("key IS NULL").select("row"))
    others = dense_number(others.withColumn("place", F.monotonically_increasing_id()), ["place"], "key", start=(ids["largest"] or 0) + 1)
    return (
        keyed.where("key IS NOT NULL").join(side, "key", "left_anti")
        .unionByName(several.where("own").select("key", "row")).unionByName(others.select("key", "row"))
    )


def as_row(docs: DataFrame) -> Column:
    """All columns of a table in one struct ``row``, where no other name can clash with theirs."""
    return F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")


def with_row_hash(docs: DataFrame, *salt: Column) -> DataFrame:
    """Every row as (row, hash), with a 64-bit hash of its id, or of its place where the id is missing or repeated.

    So rows that share an id, or have none, spread like all others.  Places
    are those of the stored input; such a table is written out once, so that
    its hashes stay.
    """
    rows = docs.select(as_row(docs), F.col("doc_id").alias("id"))
    shared = docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1 OR doc_id IS NULL")
    shared = stored(shared.select(F.col("doc_id").alias("shared_id"), F.lit(True).alias("shared")), "shared_ids")
    if not shared.head(1):
        return rows.select("row", F.xxhash64(*salt, "id").alias("hash"))
    place = F.when(F.col("shared"), F.monotonically_increasing_id())
    rows = rows.join(if_small(shared, 16), F.col("id").eqNullSafe(F.col("shared_id")), "left")
    return stored(rows.select("row", F.xxhash64(*salt, "id", place).alias("hash")), "hashed_rows")
