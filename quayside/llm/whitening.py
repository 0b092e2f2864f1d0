"""Whitening vectors: uncorrelated components of equal variance, by distributed matrix products."""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.numbering import number_rows

#: A block of rows holds so many numbers (4 MB), and one task adds up the products of so many blocks.
BLOCK_NUMBERS, BLOCKS_A_TASK = 1 << 19, 16


def integer_vectors(vectors: DataFrame, scale: int = 64, shift: int = 0, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Rows (id, x): floor(scale * c) + shift of each component c.

    Vectors that are null, empty, or hold a null or non-finite component are left out, and so are those
    whose length is not the commonest one. Rows may repeat; ids may be null.
    """
    c = F.col(vector_col).cast("array<double>")
    usable = (F.size(c) > 0) & F.forall(c, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = vectors.where(usable).select(id_col, F.transform(c, lambda v: F.floor(v * scale).cast("bigint") + shift).alias("x"))
    return rows.where(F.size("x") == F.lit(rows.agg(F.mode(F.size("x"), deterministic=True)).first()[0]))


def _blocks(rows: DataFrame, width: int) -> BlockMatrix:
    """A distributed matrix of the rows (position, centred)."""
    vectors = MLUtils.convertVectorColumnsFromML(rows.select("position", array_to_vector("centred").alias("vector")), "vector")
    return IndexedRowMatrix(vectors).toBlockMatrix(max(1, BLOCK_NUMBERS // width), width)


def _covariance(matrix: BlockMatrix, n: int) -> np.ndarray:
    """The products of all pairs of columns, summed over the rows in many tasks, over n."""
    tasks = math.ceil(matrix.numRowBlocks / BLOCKS_A_TASK)
    # Only the JVM's method can split the sum; the plain product would bring all rows to one task.
    product = matrix.transpose()._java_matrix_wrapper.call("multiply", matrix._java_matrix_wrapper._java_model, tasks)
    return BlockMatrix(product, matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray() / n


def whiten(rows: DataFrame, components: int = 16, id_col: str = "vec_id") -> DataFrame:
    """Rows (id, component, n, deviation, whitened, explained, identity_error) from (id, x) of integers.

    The covariance is that of the `n` distinct vectors, so copies weigh nothing. Components are
    numbered from 1 by falling variance, of which `explained` is their share; there are at most as
    many as x has entries. `deviation` is the sum of (n * x - sum of all x)^2, exactly.
    `identity_error` tells how far the covariance of the whitened vectors is from the identity. A
    component in which the vectors do not vary has no whitened value. An empty table gives an empty one.
    """
    session = rows.sparkSession
    rows = number_rows(rows.select(id_col, "x"))
    fit = number_rows(rows.select("x").distinct())
    n, width = fit.agg(F.count("*"), F.coalesce(F.max(F.size("x")), F.lit(0))).first()
    types = "component int, n bigint, deviation decimal(38,0), whitened double, explained double, identity_error double"
    if not n:
        return rows.select(id_col, *(F.lit(None).cast(t.split()[1]).alias(t.split()[0]) for t in types.split(", "))).limit(0)
    sums = fit.agg(*(F.sum(F.get("x", F.lit(i))) for i in range(width))).first()
    apart = F.zip_with("x", F.lit(list(sums)).cast("array<bigint>"), lambda x, s: x * n - s)
    centred = F.transform(apart, lambda v: v / n).alias("centred")

    fit_blocks = _blocks(fit.select("position", centred), width)
    variances, vectors = np.linalg.eigh(_covariance(fit_blocks, n))
    total, order = variances.sum(), np.argsort(-variances)[:components]
    variances, vectors = variances[order], vectors[:, order]
    varied = variances > total * width * np.finfo(float).eps
    weights = np.where(varied, vectors / np.sqrt(np.where(varied, variances, 1)), 0)
    whitener = BlockMatrix(session.sparkContext.parallelize([((0, 0), Matrices.dense(width, len(order), weights.ravel("F").tolist()))], 1), width, len(order))
    error = np.abs(_covariance(fit_blocks.multiply(whitener), n) - np.diag(varied)).max()

    projected = _blocks(rows.select("position", centred), width).multiply(whitener).toIndexedRowMatrix().rows
    projected = session.createDataFrame(projected.map(lambda r: (r.index, r.vector.toArray().tolist())), "position bigint, whitened array<double>")
    deviation = F.aggregate(apart, F.lit(0).cast("decimal(38,0)"), lambda total, v: (total + v.cast("decimal(19,0)") * v.cast("decimal(19,0)")).cast("decimal(38,0)"))
    shares = F.lit([float(v / total) if total else 0.0 for v in variances])
    made = rows.select(id_col, "position", deviation.alias("deviation")).join(projected, "position")
    made = made.select(id_col, "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return made.select(id_col, (F.col("at") + 1).alias("component"), F.lit(n).cast("bigint").alias("n"), "deviation",
                       F.when(F.get(F.lit(varied.tolist()), "at"), F.col("whitened")).alias("whitened"),
                       F.get(shares, "at").alias("explained"), F.lit(float(error)).alias("identity_error"))
