"""Helpers that several text and vector operators share: written tables, whole-number
vectors, and joins that no frequent key can slow down."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabreg.session import scratch_path

HOT_KEYS = 1000  # a key is hot if it holds over a 1000th of the rows, so there are fewer than that
LARGEST = 2**28  # whole numbers below this have squared distances that fit into a long


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in the shared work folder and read back."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def whole_vectors(vectors: DataFrame, vector_col: str, of: Column, scale: int = 256) -> DataFrame:
    """``of, x``: each vector as the whole numbers ``floor(scale * component)``.

    Left out are vectors that are NULL, empty or hold a component that is NULL, not finite or
    2**28 or more after scaling, and vectors of another length than most.
    """
    scaled = F.transform(F.col(vector_col), lambda c: F.floor(c.cast("double") * scale))
    fits = F.forall(F.col(vector_col), lambda c: F.coalesce(F.abs(c.cast("double") * scale) < LARGEST, F.lit(False)))
    rows = vectors.where(F.coalesce(fits & (F.size(vector_col) > 0), F.lit(False))).select(of.alias("of"), scaled.cast("array<int>").alias("x"))
    common = rows.groupBy(F.size("x").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("x") == (common["n"] if common else 0))


def matrix(batch: pa.RecordBatch, column: str, dtype: str):
    """A column of equally long arrays as a NumPy matrix, one row each."""
    return batch.column(column).flatten().to_numpy(zero_copy_only=False).astype(dtype).reshape(batch.num_rows, -1)


def list_column(rows) -> pa.ListArray:
    """The rows of a NumPy matrix as a column of arrays."""
    ends = range(0, rows.size + 1, rows.shape[1]) if rows.size else [0] * (len(rows) + 1)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(rows.ravel()))


def join_totals(rows: DataFrame, totals: DataFrame, key: str, size: str) -> DataFrame:
    """Add the columns of ``totals``, which has one row per ``key`` and the number of its rows
    in ``size``, to ``rows``; NULL is a key like any other.

    Totals of hot keys are broadcast, so their rows stay where they are; only the rows of
    the other keys are shuffled.
    """
    totals = written(totals.withColumnRenamed(key, "_key"), "totals")
    n = totals.agg(F.coalesce(F.sum(size), F.lit(0))).first()[0]
    hot = totals.where(F.col(size) * HOT_KEYS > n)
    same = F.col(key).eqNullSafe(F.col("_key"))
    near = rows.join(F.broadcast(hot), same)
    far = rows.join(F.broadcast(hot.select("_key")), same, "left_anti").join(totals.where(F.col(size) * HOT_KEYS <= n), same)
    return near.unionByName(far).drop("_key")
