"""Dense numbering at scale: audit ids and batch numbers.

A global ``row_number()`` would pull every row into one partition, and
``monotonically_increasing_id`` leaves gaps.  Instead the rows are range
partitioned on the ordering key and sorted inside each partition; each row's
position in its partition is read from ``monotonically_increasing_id`` (whose
low 33 bits count rows within a partition), the result is checkpointed so the
sampled range bounds and positions are fixed, and a per-partition running
offset -- one row per partition, a bounded table that is broadcast -- turns
positions into dense numbers in key order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auditload.functions import equals, is_pending, matches_optional
from auditload.plans.params import FINAL_JOB_SQL
from auditload.session import materialize, work_root

_POSITION_MASK = (1 << 33) - 1


def dense_number(
    df: DataFrame, order_by: list[str], name: str, start: int = 1, partitions: int | None = None
) -> DataFrame:
    """Add ``name`` numbering the rows start, start+1, ... in ``order_by`` order.

    Equal keys land in one range partition, so ties are numbered next to each
    other (in an arbitrary order among themselves).
    """
    spark = df.sparkSession
    work_root(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n_parts, *order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id().bitwiseAND(F.lit(_POSITION_MASK)))
        .checkpoint(eager=True)
    )
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset")
    )
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.lit(start) + F.col("_offset") + F.col("_pos")).cast("bigint"))
        .drop("_part", "_pos", "_offset")
    )


def max_audit_id(ledger: DataFrame) -> int:
    """The largest audit id of the ledger, 0 when it is empty."""
    return ledger.agg(F.coalesce(F.max("audit_id"), F.lit(0)).alias("m")).first()["m"]


def max_batch_no(ledger: DataFrame) -> int:
    """The largest batch number of the ledger, 0 when there is none."""
    return ledger.agg(F.coalesce(F.max("batch_no"), F.lit(0)).alias("m")).first()["m"]


def assign_audit_ids(new_rows: DataFrame, last_id: int, order_by: list[str]) -> DataFrame:
    """Give new rows the ids last_id+1 .. last_id+n, dense and in key order."""
    return dense_number(new_rows, order_by, "audit_id", start=last_id + 1)


def assign_batches(ledger: DataFrame, size: int = 100, job: str | None = None) -> DataFrame:
    """Batch numbers for pending rows without a batch, numbered after the highest batch.

    Distinct candidate items are numbered 1..n in item_id order and item k
    goes to batch H + 1 + (k - 1) div size, so all rows of one item share a batch.
    """
    if size < 1:
        raise ValueError("batch size must be at least 1")
    candidates = ledger.where(
        is_pending() & F.col("batch_no").isNull() & matches_optional("job_name", job)
    ).select("audit_id", "item_id")
    highest = max_batch_no(ledger)
    items = dense_number(candidates.select("item_id").distinct(), ["item_id"], "_k")
    numbered = items.select(
        "item_id", (F.lit(highest + 1) + F.floor((F.col("_k") - 1) / F.lit(size))).cast("int").alias("batch_no")
    )
    return candidates.join(numbered, "item_id").select("audit_id", "item_id", "batch_no")


ASSIGN_BATCHES_SQL = """
WITH h AS (SELECT coalesce(max(batch_no), 0) AS h FROM audit_ledger),
c AS (SELECT audit_id, item_id FROM audit_ledger WHERE processed_flag = 'N' AND batch_no IS NULL),
k AS (SELECT item_id, row_number() OVER (ORDER BY item_id) AS k FROM (SELECT DISTINCT item_id FROM c))
SELECT c.audit_id, c.item_id, CAST((SELECT h FROM h) + 1 + (k.k - 1) // 100 AS INTEGER) AS batch_no
FROM c JOIN k ON c.item_id = k.item_id
"""


# ---------------------------------------------------------------- batches bounded by weight
#
# Greedy packing in item order: an item joins the open batch if the batch's
# weight plus its own stays within the limit, else it opens the next batch.
# An item is known by its offset, the weight of all items before it.  A batch
# opened at offset o ends before the item with the largest offset up to
# o + limit, which opens the next one; so every item has a single successor,
# and the batches are the chain of successors from the first item on.  Doubling
# the length of the jumps finds the whole chain in about log2(batches) joins.


def _running_total(ranged: DataFrame, value: str) -> DataFrame:
    """Add ``_total``, the sum of ``value`` over the rows up to each one, to rows ranged by item_id with their partition in ``_part``.

    Only the partitions' sums are added up in one place, and they are few.
    """
    sums = ranged.groupBy("_part").agg(F.sum(value).alias("_sum"))
    before = sums.select("_part", (F.sum("_sum").over(Window.orderBy("_part")) - F.col("_sum")).alias("_before"))
    within = F.sum(value).over(Window.partitionBy("_part").orderBy("item_id").rowsBetween(Window.unboundedPreceding, 0))
    return ranged.join(F.broadcast(before), "_part").withColumn("_total", F.col("_before") + within).drop("_before")


def _successors(nodes: DataFrame, limit: int) -> DataFrame:
    """For items with a weight (offset, weight), the offset at which the next batch opens: (node, jump).

    Offsets are looked up within stretches of one limit's length, which hold
    at most ``limit`` items each.  The last batch has no successor.
    """
    end = nodes.agg(F.max(F.col("offset") + F.col("weight"))).first()[0] or 0
    stretch = F.floor(F.col("offset") / limit)
    last = F.max("offset").over(Window.partitionBy("stretch"))
    points = nodes.withColumn("stretch", stretch).withColumn("last", last)
    seekers = points.where((F.col("weight") <= limit) & (F.col("offset") + limit < end)).select(
        F.col("stretch") + 1, (F.col("offset") + limit).alias("at"), F.col("offset").alias("node"), "last", F.lit(None).cast("long"))
    places = points.select("stretch", F.col("offset").alias("at"), F.lit(None).cast("long"), "last", "offset")
    passed = Window.partitionBy("stretch").orderBy("at", F.col("node").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    found = places.toDF("stretch", "at", "node", "last", "place").union(seekers).withColumn("place", F.last("place", True).over(passed))
    light = found.where("node IS NOT NULL").select("node", F.coalesce("place", "last").alias("jump"))
    heavy = nodes.where(F.col("weight") > limit).select(F.col("offset").alias("node"), (F.col("offset") + F.col("weight")).alias("jump"))
    return light.unionByName(heavy)


def _chain(successors: DataFrame) -> DataFrame:
    """Offsets reached from offset 0 by following successors any number of times, 0 included: (node)."""
    spark = successors.sparkSession
    reached, jumps = spark.createDataFrame([(0,)], "node long"), materialize(successors)
    while not jumps.isEmpty():
        reached = materialize(reached.unionByName(reached.join(jumps, "node").select(F.col("jump").alias("node"))))
        onward = jumps.select(F.col("node").alias("jump"), F.col("jump").alias("onward"))
        jumps = materialize(jumps.join(onward, "jump").select("node", F.col("onward").alias("jump")))
    return reached


def weighted_batches(items: DataFrame, limit: int, first_batch: int, partitions: int | None = None) -> DataFrame:
    """Greedy batches of items (``item_id``, ``weight``) bounded by total weight, in item_id order.

    An item heavier than the limit gets a batch of its own.  Batches are
    numbered from ``first_batch``.
    """
    if limit < 1:
        raise ValueError("weight limit must be at least 1")
    n_parts = partitions or int(items.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(
        items.select("item_id", F.col("weight").cast("long").alias("weight")).repartitionByRange(n_parts, "item_id")
        .withColumn("_part", F.spark_partition_id()))
    placed = materialize(_running_total(ranged, "weight").withColumn("offset", F.col("_total") - F.col("weight")).drop("_total"))

    nodes = placed.where("weight > 0")
    openings = nodes.join(_chain(_successors(nodes.select("offset", "weight"), limit)).withColumnRenamed("node", "offset"), "offset")
    # Items without weight stay in the open batch.  After an overweight item, or at the start, none is open:
    # the first of them opens one, which the next item joins unless it is overweight itself.
    full = nodes.where(F.col("weight") > limit).select((F.col("offset") + F.col("weight")).alias("offset"))
    full = full.unionByName(items.sparkSession.createDataFrame([(0,)], "offset long"))
    weightless = placed.where("weight = 0").groupBy("offset").agg(F.min("item_id").alias("item_id")).join(full, "offset", "left_semi")
    joined = openings.where(F.col("weight") <= limit).join(weightless, "offset", "left_semi").select("item_id")
    opened = openings.select("item_id").join(joined, "item_id", "left_anti").unionByName(weightless.select("item_id"))

    marked = placed.join(opened.withColumn("_opens", F.lit(1)), "item_id", "left").withColumn("_opens", F.coalesce("_opens", F.lit(0)))
    return _running_total(materialize(marked), "_opens").select(
        "item_id", "weight", (F.col("_total") + first_batch - 1).cast("int").alias("batch_no"))


def assign_weighted_batches(ledger: DataFrame, sources: DataFrame, job: str, source_table: str,
                            limit: int = 50_000) -> DataFrame:
    """Batches for a job's unbatched pending items, bounded by their source rows in one source.

    An item's weight is its row count in the source (0 if none); batches are
    numbered after the ledger's largest batch number.
    """
    items = ledger.where(
        is_pending() & F.col("batch_no").isNull() & equals("job_name", job)
    ).select("item_id").distinct()
    weights = (
        sources.where(equals("source_table", source_table) & F.col("item_id").isNotNull())
        .groupBy("item_id")
        .agg(F.count(F.lit(1)).alias("weight"))
    )
    weighted = items.join(weights, "item_id", "left").select("item_id", F.coalesce("weight", F.lit(0)).alias("weight"))
    return weighted_batches(weighted, limit, max_batch_no(ledger) + 1).select(
        "item_id", F.col("weight").cast("bigint"), F.col("batch_no").cast("int")
    )


ASSIGN_WEIGHTED_BATCHES_SQL = f"""
WITH RECURSIVE p AS ({FINAL_JOB_SQL}),
h AS (SELECT coalesce(max(batch_no), 0) AS h FROM audit_ledger),
it AS (SELECT DISTINCT item_id FROM audit_ledger
       WHERE job_name = (SELECT job FROM p) AND processed_flag = 'N' AND batch_no IS NULL),
sc AS (SELECT item_id, count(*) AS n FROM source_rows
       WHERE source_table = (SELECT source FROM p) AND item_id IS NOT NULL GROUP BY item_id),
w AS (SELECT it.item_id, coalesce(sc.n, 0) AS weight, row_number() OVER (ORDER BY it.item_id) AS i
      FROM it LEFT JOIN sc ON sc.item_id = it.item_id),
g(i, batch_no, cur) AS (
  SELECT i, (SELECT h FROM h) + 1, weight FROM w WHERE i = 1
  UNION ALL
  SELECT w.i,
         CASE WHEN g.cur + w.weight <= 50000 THEN g.batch_no ELSE g.batch_no + 1 END,
         CASE WHEN g.cur + w.weight <= 50000 THEN g.cur + w.weight ELSE w.weight END
  FROM g JOIN w ON w.i = g.i + 1)
SELECT w.item_id, w.weight, CAST(g.batch_no AS INTEGER) AS batch_no FROM w JOIN g ON g.i = w.i
"""
