"""Whitening of embeddings: projections on the main directions of the corpus, each scaled to variance one.

The centred vectors become a distributed block matrix.  Its transpose times
itself is the scatter matrix, a small square matrix whose eigenvectors are
found on the driver, and a second block product projects all rows.  Entries
are centred before anything is multiplied, so a large common offset costs no
precision.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditload.llm.tables import if_small, stored
from auditload.llm.vectors import is_finite

BLOCK_ROWS = 2048
# Blocks whose products one task adds up.
BLOCKS_PER_TASK = 8
# Directions with less than this share of the largest variance are rounding noise.
LEAST_VARIANCE = 1e-12
_ROW_BITS = 33


@dataclass
class Whitened:
    """Whitened rows and what was learned from them.

    ``rows`` has vec_id, vector (as given), whitened (one double per component).
    ``sums`` are the sums per dimension, ``explained`` each component's share
    of the total variance, and ``identity_error`` the largest entry by which
    the covariance of the whitened rows departs from the identity.
    """

    rows: DataFrame
    count: int
    sums: list
    explained: list[float]
    identity_error: float


def _numbered(vectors: DataFrame) -> tuple[DataFrame, int]:
    """Usable vectors with consecutive numbers from 0, and how many there are.

    The written rows keep their partition and place, so numbering needs no
    shuffle: only the partitions' sizes are added up.
    """
    usable = vectors.where(F.col("vec_id").isNotNull() & is_finite("vector")).select("vec_id", "vector")
    kept = stored(usable.withColumn("_at", F.monotonically_increasing_id()), "vectors")
    part = F.shiftright("_at", _ROW_BITS)
    sizes = kept.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n")).orderBy("part").collect()
    ends = np.cumsum([r["n"] for r in sizes]).tolist()
    starts = kept.sparkSession.createDataFrame(
        [(r["part"], end - r["n"]) for r, end in zip(sizes, ends, strict=True)], "part long, start long")
    row = F.col("start") + F.col("_at").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return kept.join(F.broadcast(starts), part == F.col("part")).select(row.alias("row"), "vec_id", "vector"), ends[-1] if ends else 0


def _times(left: BlockMatrix, right: BlockMatrix, parts: int) -> BlockMatrix:
    """The matrix product, with the summed dimension dealt to ``parts`` tasks (an option only the JVM method has)."""
    product = left._java_matrix_wrapper.call("multiply", right._java_matrix_wrapper._java_model, parts)
    return BlockMatrix(product, left.rowsPerBlock, right.colsPerBlock)


def _projected_rows(matrix: BlockMatrix):
    """The rows of a matrix of one block column, as (row, values)."""
    height = matrix.rowsPerBlock
    return matrix.blocks.flatMap(
        lambda block: ((block[0][0] * height + i, values) for i, values in enumerate(block[1].toArray().tolist())))


def whiten(vectors: DataFrame, components: int = 32) -> Whitened | None:
    """Project vectors on their ``components`` main directions, scaled to variance one.

    ``vectors`` has vec_id and vector, an array of numbers; other columns
    don't matter.  Rows without an id or with missing or non-finite entries
    are left out; repeated rows all count.  Short vectors count as ending in
    zeros.  Directions without variance are left out, so there can be fewer
    components.  The result is None if no row or no variance is left.
    """
    spark = vectors.sparkSession
    rows, count = _numbered(vectors)
    sizes = rows.agg(F.min(F.size("vector")).alias("least"), F.max(F.size("vector")).alias("width")).first()
    width = sizes["width"]
    if not count or not width:
        return None
    entry = rows.schema["vector"].dataType.elementType
    if sizes["least"] < width:
        zeros = F.array_repeat(F.lit(0).cast(entry), width)
        rows = rows.withColumn("vector", F.slice(F.concat("vector", zeros), 1, width))
    sums = [r["total"] for r in rows.select(F.posexplode("vector")).groupBy("pos").agg(F.sum("col").alias("total")).orderBy("pos").collect()]

    centred = F.zip_with("vector", F.array(*map(F.lit, sums)), lambda x, total: ((x * count - total) / count).cast("double"))
    table = MLUtils.convertVectorColumnsFromML(rows.select("row", array_to_vector(centred).alias("vector")), "vector")
    matrix = IndexedRowMatrix(table, count, width).toBlockMatrix(BLOCK_ROWS, width)
    blocks = -(-count // BLOCK_ROWS)
    scatter = _times(matrix.transpose(), matrix, min(blocks, max(32, blocks // BLOCKS_PER_TASK))).toLocalMatrix().toArray()

    variance, directions = np.linalg.eigh(scatter / count)
    order = np.argsort(-variance)[:components]
    order = order[variance[order] > LEAST_VARIANCE * max(variance.max(), 0.0)]
    if not len(order):
        return None
    scaled = directions[:, order] / np.sqrt(variance[order])
    weights = spark.sparkContext.parallelize([((0, 0), Matrices.dense(*scaled.shape, scaled.ravel("F")))], 1)
    projected = _projected_rows(matrix.multiply(BlockMatrix(weights, width, len(order), *scaled.shape)))
    whitened = stored(spark.createDataFrame(projected, "row long, whitened array<double>", verifySchema=False), "whitened")

    check = MLUtils.convertVectorColumnsFromML(whitened.select("row", array_to_vector("whitened").alias("vector")), "vector")
    covariance = IndexedRowMatrix(check, count, len(order)).computeGramianMatrix().toArray() / count
    return Whitened(
        rows=rows.join(if_small(whitened, 16 + 8 * len(order)), "row").select("vec_id", "vector", "whitened"),
        count=count, sums=sums, explained=(variance[order] / np.trace(scatter) * count).tolist(),
        identity_error=float(np.abs(covariance - np.eye(len(order))).max()))
