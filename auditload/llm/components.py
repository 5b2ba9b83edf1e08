"""Connected components of a link table, by repeated joins instead of a graph in memory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditload.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """For links (a, b), each node with the smallest node reachable from it: (node, component).

    Alternates two steps that hang every node's neighbours on its smallest
    neighbour, first the larger ones, then the smaller ones.  Every component
    becomes a star around its smallest node in a few rounds.  Neighbourhoods
    are only ever reduced to their minimum, so a node with very many links
    costs one partial aggregate per task.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        edges = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        hung = edges.join(least, "a")
        edges = stored(
            hung.select(F.col("b").alias("a"), F.col("m").alias("b"))
            .unionByName(hung.select("a", F.col("m").alias("b"))).where("a <> b").distinct(),
            "links",
        )
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            break
        before = now
    centres = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(centres)
