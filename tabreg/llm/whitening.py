"""Embedding whitening: vectors projected on their principal components, at unit variance.

Sums and the covariance are gathered task by task and added up in Spark; the covariance, as
wide as a vector is long, is taken apart by ``spectral`` and the resulting small projection
is sent to all tasks. Every different vector counts once in the fit, so copies don't
pull the components towards themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabreg.llm.spectral import leading_components
from tabreg.llm.tables import list_column, matrix, whole_vectors, written


def _by_task(function, dtype: str, names: list[str]):
    """Apply ``function`` to each batch's matrix ``x``, add up the results of a task and yield
    its entries by position."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = function(matrix(batch, "x", dtype))
                total = part if total is None else total + part
        if total is not None:
            at = np.indices(total.shape).reshape(total.ndim, -1)
            yield pa.RecordBatch.from_arrays([*map(pa.array, at), pa.array(total.ravel())], names)

    return add_up


def column_sums(rows: DataFrame, width: int) -> np.ndarray:
    """Exact sums of the components of the whole-number vectors ``x``."""
    found = rows.select("x").mapInArrow(_by_task(lambda x: x.sum(axis=0), "int64", ["i", "v"]), "i long, v long")
    sums = np.zeros(width, dtype=np.int64)
    for r in found.groupBy("i").agg(F.sum("v").alias("v")).collect():  # one row per component
        sums[r["i"]] = r["v"]
    return sums


def covariance(rows: DataFrame, mean: np.ndarray, n: int) -> np.ndarray:
    """Covariance of the vectors ``x`` with divisor ``n``, centred before multiplying."""
    found = rows.select("x").mapInArrow(_by_task(lambda x: (x - mean).T @ (x - mean), "float64", ["i", "j", "v"]), "i long, j long, v double")
    out = np.zeros((len(mean), len(mean)))
    for r in found.groupBy("i", "j").agg(F.sum("v").alias("v")).collect():  # one row per pair of components
        out[r["i"], r["j"]] = r["v"] / n
    return (out + out.T) / 2


@dataclass
class Whitening:
    """Fitted on ``n`` different vectors with component sums ``sums``: eigenvalues of their
    covariance in falling order, unit eigenvectors as columns, shares of the whole variance, and
    the largest deviation of the whitened vectors' covariance from the identity."""

    n: int
    sums: np.ndarray
    variances: np.ndarray
    components: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def project(self, rows: DataFrame) -> DataFrame:
        """Add ``whitened`` to rows with whole-number vectors ``x``."""
        mean, turn = self.sums / max(self.n, 1), self.components / np.sqrt(self.variances)

        def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.append_column("whitened", list_column((matrix(batch, "x", "float64") - mean) @ turn))

        return rows.mapInArrow(whiten, T.StructType([*rows.schema, T.StructField("whitened", T.ArrayType(T.DoubleType()))]))


def fit_whitening(distinct: DataFrame, components: int = 4) -> Whitening:
    """Fit on the rows of ``distinct``, whose vectors ``x`` are whole numbers. Directions
    without variance are no components, so there may be fewer than asked for."""
    n = distinct.count()
    width = len(distinct.first()["x"]) if n else 0
    sums = column_sums(distinct, width)
    spread = covariance(distinct, sums / max(n, 1), n)
    values, vectors = leading_components(spread, components)
    real = values > 1e-12 * max(np.trace(spread), 1e-300)
    fitted = Whitening(n, sums, values[real], vectors[:, real], values[real] / max(np.trace(spread), 1e-300))
    if real.any():
        whitened = fitted.project(distinct).select(F.col("whitened").alias("x"))
        fitted.identity_error = float(np.abs(covariance(whitened, np.zeros(real.sum()), n) - np.eye(real.sum())).max())
    return fitted


def whiten_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 4) -> tuple[DataFrame, Whitening]:
    """``id_col, whitened, deviation`` of every usable vector, and the fitted whitening.

    Components become ``floor(256 * c)``; ``whole_vectors`` says which vectors are left out.
    ``deviation`` is the exact squared distance between n times the vector and the sum of all
    n different vectors, a decimal, since it outgrows a long. Repeated rows are whitened each.
    """
    rows = written(whole_vectors(vectors, vector_col, F.struct(F.col(id_col).alias("id"))), "whole-vectors")
    fitted = fit_whitening(written(rows.select("x").distinct(), "distinct-vectors"), components)
    if not fitted.n:
        return rows.select(F.col("of.id").alias(id_col), F.array().cast("array<double>").alias("whitened"), F.lit(0).cast("decimal(38,0)").alias("deviation")), fitted

    def whole(value) -> Column:
        return F.lit(str(value)).cast("decimal(38,0)")

    # |n x - S|^2 = n^2 |x|^2 - 2 n x.S + |S|^2, with both products of vectors as exact longs.
    square = F.aggregate("x", F.lit(0).cast("long"), lambda total, c: total + c.cast("long") * c)
    total = F.array(*[F.lit(int(s)).cast("long") for s in fitted.sums])
    dot = F.aggregate(F.zip_with("x", total, lambda c, s: c * s), F.lit(0).cast("long"), lambda all_, c: all_ + c)
    deviation = whole(fitted.n**2) * square.cast("decimal(19,0)") - whole(2 * fitted.n) * dot.cast("decimal(19,0)") + whole(sum(int(s) ** 2 for s in fitted.sums))
    return fitted.project(rows).select(F.col("of.id").alias(id_col), "whitened", deviation.cast("decimal(38,0)").alias("deviation")), fitted
