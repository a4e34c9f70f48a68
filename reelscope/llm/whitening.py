"""Whitening of embedding vectors with distributed block matrices."""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelscope.llm.stored import stored
from reelscope.session import task_slots

BLOCK_VALUES = 1 << 23  # at most 64 MB a block


def finite(vector: Column) -> Column:
    """Whether the vector exists and holds only finite numbers."""
    bad = F.exists(vector, lambda v: v.isNull() | F.isnan(v.cast("double")) | (F.abs(v.cast("double")) == float("inf")))
    return vector.isNotNull() & ~F.coalesce(bad, F.lit(False))


def numbered(rows: DataFrame) -> DataFrame:
    """The rows, stored, with an ``index`` that runs from 0 without gaps."""
    marked = stored(rows.withColumn("_mark", F.monotonically_increasing_id()))
    part = F.shiftrightunsigned("_mark", 33)
    # One row per partition of the input.
    starts = marked.groupBy(part.alias("_part")).agg(F.count("*").alias("_rows"), F.min("_mark").alias("_first")) \
        .select("_part", (F.sum("_rows").over(Window.orderBy("_part")) - F.col("_rows") - F.col("_first")).alias("_shift"))
    return marked.join(F.broadcast(starts), part == F.col("_part")) \
        .withColumn("index", F.col("_mark") + F.col("_shift")).drop("_mark", "_part", "_shift")


def block_matrix(rows: DataFrame, n_rows: int, width: int) -> BlockMatrix:
    """Blocks of the vectors in ``rows`` (index, vector); rows that are missing are zero."""
    # Blocks grow with the table, so that their number, which the driver knows, stays small.
    height = min(max(1024, n_rows // 10_000), max(1, BLOCK_VALUES // width))
    vectors = rows.select("index", array_to_vector("vector").alias("vector"))
    return IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(vectors, "vector"), n_rows, width).toBlockMatrix(height, width)


def covariance(fit: DataFrame, n_fit: int, n_rows: int, slots: int) -> tuple[list, np.ndarray]:
    """Sums of the vectors in ``fit`` (index, vector) and their covariance, divisor ``n_fit``.

    Vectors are centred before they are multiplied, so no precision is lost to a large mean.
    """
    width = len(fit.first()["vector"])
    sums = list(fit.agg(*[F.sum(F.col("vector")[i]) for i in range(width)]).first())
    blocks = block_matrix(fit.select("index", centred(F.col("vector"), sums, n_fit).alias("vector")), n_rows, width)
    n_blocks = -(-n_rows // blocks.rowsPerBlock)
    # The Python method has no parameter for splitting the inner dimension.  Without a split, one task would
    # multiply all blocks, since the product is a single block.
    splits = min(n_blocks, max(slots, n_blocks // 32))
    product = blocks.transpose()._java_matrix_wrapper.call("multiply", blocks._java_matrix_wrapper._java_model, splits)
    return sums, BlockMatrix(product, width, width).toLocalMatrix().toArray() / n_fit


def centred(vector: Column, sums: list, n: int) -> Column:
    """The vector less the mean; exact up to one rounding if its values are integers."""
    return F.array(*[((vector[i] * F.lit(n) - F.lit(total)) / F.lit(n)).cast("double") for i, total in enumerate(sums)])


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 16) -> DataFrame:
    """Project vectors on their principal components, scaled to unit variance.

    The fit counts each different vector once, so copies don't bend it.  Centred rows form
    a distributed block matrix; its product with its transpose gives the covariance, whose
    eigenvectors are found on the driver (its size is the vectors' width squared), and a
    second product projects all rows.

    Returns one row per vector: the id, ``vector``, ``whitened`` (one value per component,
    by falling eigenvalue), ``explained`` (each component's share of the variance), and the
    same for all rows ``n`` (different vectors), ``sums`` (over these, per dimension) and
    ``identity_error``, the largest difference between the covariance of what came out and
    the identity.  Components without variance are left out, so there are fewer than
    ``components`` for narrow or dependent vectors, and none for a single vector.

    Vectors that are null, that hold null or non-finite values, or that are shorter or longer
    than most are dropped.  Rows that repeat an id, or have none, stay apart; other columns
    are ignored; an empty table gives an empty result.
    """
    spark = vectors.sparkSession
    given = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).where(finite(F.col("vector")))
    common = given.groupBy(F.size("vector").alias("width")).count().where("width > 0").orderBy(F.desc("count"), "width").first()
    if common is None:
        none = F.array().cast("array<double>")
        return given.where("false").select(
            F.col("id").alias(id_col), "vector", none.alias("whitened"), none.alias("explained"),
            F.lit(0).cast("long").alias("n"), F.col("vector").alias("sums"), F.lit(0.0).alias("identity_error"))
    rows = numbered(given.where(F.size("vector") == common["width"]))
    fit = stored(rows.groupBy("vector").agg(F.min("index").alias("index")))
    n_rows, n, slots = rows.count(), fit.count(), task_slots(spark)

    sums, scatter = covariance(fit, n, n_rows, slots)
    values, directions = np.linalg.eigh(scatter)
    order = [i for i in np.argsort(-values)[:components] if values[i] > values.max() * len(values) * np.finfo(float).eps]
    error = 0.0
    if order:
        scaled = directions[:, order] / np.sqrt(values[order])
        turn = BlockMatrix(spark.sparkContext.parallelize(
            [((0, 0), Matrices.dense(*scaled.shape, scaled.ravel(order="F")))], 1), *scaled.shape)
        blocks = block_matrix(rows.select("index", centred(F.col("vector"), sums, n).alias("vector")), n_rows, len(sums))
        projected = blocks.multiply(turn).toIndexedRowMatrix().rows.map(lambda r: (r.index, r.vector.toArray().tolist()))
        whitened = stored(spark.createDataFrame(projected, "index long, vector array<double>"))
        _, spread = covariance(whitened.join(fit.select("index"), "index", "left_semi"), n, n_rows, slots)
        error = float(np.abs(spread - np.eye(len(order))).max())
        rows = rows.join(whitened.select("index", F.col("vector").alias("whitened")), "index")
    else:
        rows = rows.withColumn("whitened", F.array().cast("array<double>"))
    explained = [float(values[i] / np.trace(scatter)) for i in order]
    return rows.select(
        F.col("id").alias(id_col), "vector", "whitened", F.array(*map(F.lit, explained)).cast("array<double>").alias("explained"),
        F.lit(n).cast("long").alias("n"), F.array(*map(F.lit, sums)).alias("sums"), F.lit(error).alias("identity_error"))
