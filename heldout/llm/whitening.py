"""Whitening of embeddings: rotated to their principal directions and scaled to unit variance.

Centred vectors are the rows of one distributed matrix of blocks.  The product
of its transpose with itself is their scatter matrix, which is as wide as a
vector and is decomposed on the driver.  A second product, with the scaled
eigenvectors, whitens all rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heldout.session import RunFolder
from heldout.sources.tables import read_table

BLOCK = 1024  # rows, and at most as many columns, of a block


@dataclass
class Whitening:
    """``rows`` with the array ``whitened``, and what was fitted to them.

    ``variances`` are those of the components, largest first; ``total`` is that
    of all dimensions together.  ``identity_error`` is the largest difference
    between the whitened rows' covariance and the identity matrix.
    """

    rows: DataFrame
    count: int
    variances: np.ndarray
    total: float
    identity_error: float


def numbered(rows: DataFrame, folder: RunFolder, name: str) -> DataFrame:
    """``rows``, stored in ``folder``, with an ``index`` that counts them from 0."""
    stored = folder.table(rows.withColumn("_place", F.monotonically_increasing_id()), name)
    task = F.shiftright("_place", 33)
    before = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)  # a row a task
    starts = stored.groupBy(task.alias("_task")).count().select("_task", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_first"))
    return (stored.withColumn("_task", task).join(starts, "_task")
            .withColumn("index", F.col("_first") + F.col("_place") - F.shiftleft("_task", 33)).drop("_task", "_first", "_place"))


def block_matrix(rows: DataFrame, vector: str, count: int, width: int) -> BlockMatrix:
    """The arrays in ``vector`` as a matrix whose row numbers are in ``index``."""
    vectors = MLUtils.convertVectorColumnsFromML(rows.select("index", array_to_vector(vector).alias("vector")), "vector")
    return IndexedRowMatrix(vectors, count, width).toBlockMatrix(BLOCK, min(width, BLOCK))


def covariance(matrix: BlockMatrix, count: int) -> np.ndarray:
    """The covariance of the columns of a matrix of centred rows.

    The blocks are multiplied where they lie and partial sums are added, in as
    many parts as there are blocks of rows, up to 1,000.
    """
    parts = min(matrix.numRowBlocks, 1000)
    scatter = BlockMatrix(matrix.transpose()._java_matrix_wrapper.call(
        "multiply", matrix._java_matrix_wrapper._java_model, parts), matrix.colsPerBlock, matrix.colsPerBlock)
    return scatter.toLocalMatrix().toArray() / count


def whiten(spark: SparkSession, table: DataFrame, vector: str, components: int = 32) -> Whitening:
    """Whiten the arrays of doubles in ``vector`` on up to ``components`` principal components.

    Every array must be of the same length and hold finite numbers only; the
    job fails otherwise.  Repeated rows count each time.  Components on which
    the rows do not vary are left out, so a table of equal rows has empty
    results, and an empty table has none.  Components of equal variance may be
    any orthogonal directions of their space.  Other columns stay, but none may
    be called ``index`` or ``whitened``.
    """
    folder = RunFolder(spark, "whitening")
    rows = numbered(table, folder, "rows")
    count = rows.count()
    if not count:
        return Whitening(table.withColumn("whitened", F.array().cast("array<double>")), 0, np.zeros(0), 0.0, 0.0)
    mean = rows.select(Summarizer.sum(array_to_vector(vector))).first()[0].toArray() / count
    width = len(mean)
    centred = rows.select("index", F.zip_with(vector, F.lit(mean.tolist()), lambda x, m: x - m).alias("centred"))
    matrix = block_matrix(centred, "centred", count, width).persist(StorageLevel.MEMORY_AND_DISK)
    variances, directions = np.linalg.eigh(covariance(matrix, count))
    kept = [i for i in np.argsort(-variances)[:components] if variances[i] > 1e-12 * variances.sum()]
    whole, variances = float(variances.sum()), variances[kept]
    if not kept:
        matrix._java_matrix_wrapper._java_model.blocks().unpersist(False)
        return Whitening(table.withColumn("whitened", F.array().cast("array<double>")), count, variances, whole, 0.0)
    scaled = directions[:, kept] / np.sqrt(variances)
    step = matrix.colsPerBlock
    blocks = [((i, 0), Matrices.dense(len(part), len(kept), part.ravel("F").tolist()))
              for i, part in enumerate(scaled[at:at + step] for at in range(0, width, step))]
    projected = matrix.multiply(BlockMatrix(spark.sparkContext.parallelize(blocks, 1), step, len(kept), width, len(kept)))
    result = callMLlibFunc("getIndexedRows", projected.toIndexedRowMatrix()._java_matrix_wrapper._java_model)
    white = folder.table(result.select("index", vector_to_array("vector").alias("whitened")), "whitened")
    matrix._java_matrix_wrapper._java_model.blocks().unpersist(False)
    error = np.abs(covariance(block_matrix(white, "whitened", count, len(kept)), count) - np.eye(len(kept))).max()
    return Whitening(rows.join(white, "index").drop("index"), count, variances, whole, float(error))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings, as whole steps of 1/64, whitened on their 32 strongest components; a row per vector and component.

    Vectors that are null or hold null or non-finite entries are left out.
    ``deviation`` is the squared distance from the mean, times the squared
    number of vectors: a whole number, exact as long as it fits 64 bits.
    """
    finite = lambda c: F.when(F.abs(c) < float("inf"), F.floor(c.cast("double") * 64) + 1_000_000)  # else null; so is NaN
    table = read_table(spark, data_dir, "embeddings").select("vec_id", F.transform("embedding", finite).alias("steps"))
    table = table.where(F.col("steps").isNotNull() & ~F.exists("steps", F.isnull))
    sums = [row["sum"] for row in table.select(F.posexplode("steps")).groupBy("pos").agg(F.sum("col").alias("sum")).orderBy("pos").collect()]
    fitted = whiten(spark, table.withColumn("vector", F.col("steps").cast("array<double>")), "vector")
    n = F.lit(fitted.count).cast("long")
    squares = F.zip_with("steps", F.lit(sums).cast("array<long>"), lambda x, s: (n * x - s) * (n * x - s))
    explained = F.lit((fitted.variances / (fitted.total or 1)).tolist()).cast("array<double>")
    rows = fitted.rows.select("vec_id", "whitened", F.aggregate(squares, F.lit(0).cast("long"), lambda a, b: a + b).alias("deviation"))
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), n.alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(fitted.identity_error).alias("identity_error"))
