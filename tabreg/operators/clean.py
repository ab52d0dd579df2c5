"""Typing and cleaning: casts, mean filling, dropping incomplete rows and constant columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabreg.functions.columns import truncate_to_int


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns in place; values that do not convert become NULL."""
    return df.withColumns({c: F.col(c).try_cast(t) for c, t in types.items()})


def select_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Narrow to the named columns; the scan then reads only those."""
    return df.select(*cols)


def _field_type(df: DataFrame, column: str) -> T.DataType:
    return df.schema[column].dataType


def column_means(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """One row per column: non-NULL count, mean (0 when there is no value) and the
    integer a gap would be filled with (the mean truncated toward zero).

    All columns are averaged in a single aggregation pass. NaN values are left
    out of the mean so that one NaN cannot poison it.
    """
    cols = list(cols)
    aggs = []
    for c in cols:
        value = F.col(c)
        if isinstance(_field_type(df, c), (T.FloatType, T.DoubleType)):
            value = F.when(~F.isnan(value), value)
        aggs.append(F.count(value).alias(f"n_{c}"))
        aggs.append(F.coalesce(F.avg(value), F.lit(0.0)).alias(f"mean_{c}"))
    wide = df.agg(*aggs)
    rows = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"n_{c}").alias("n_values"),
                    F.col(f"mean_{c}").alias("mean"),
                )
                for c in cols
            ]
        )
    )
    out = wide.select(rows)
    # Truncation toward zero, as a fitted mean is stored in an integer column.
    return out.withColumn("fill_value", F.col("mean").cast("long").try_cast("int"))


def fit_means(df: DataFrame, cols: Iterable[str]) -> dict[str, float]:
    """Means of the columns, computed in one pass and returned to the driver.

    Only one small row (one double per column) reaches the driver.
    """
    row = column_means(df, cols).collect()
    return {r["column_name"]: float(r["mean"]) for r in row}


def fill_mean(df: DataFrame, cols: Iterable[str], means: Mapping[str, float] | None = None) -> DataFrame:
    """Fill NULLs with the column mean, keeping the column type.

    Integer columns receive the mean truncated toward zero (2016.82 gives 2016).
    A column without any value is filled with 0. Only NULLs are replaced.
    """
    cols = list(cols)
    if means is None:
        means = fit_means(df, cols)
    fills = {}
    for c in cols:
        data_type = _field_type(df, c)
        if isinstance(data_type, (T.FloatType, T.DoubleType)):
            value = F.lit(float(means[c])).cast(data_type)
            fills[c] = F.when(F.col(c).isNull(), value).otherwise(F.col(c))
        else:
            value = F.lit(truncate_to_int(means[c])).cast(data_type)
            fills[c] = F.coalesce(F.col(c), value)
    return df.withColumns(fills)


def drop_missing(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Remove rows with a NULL in any of the columns, the alternative to filling."""
    return df.na.drop(how="any", subset=list(cols))


def filter_min(df: DataFrame, column: str, lo) -> DataFrame:
    """Keep rows whose value is at least ``lo``; the filter reaches the scan when it can."""
    return df.where(F.col(column) >= F.lit(lo))


def constant_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """One row per column: exact number of distinct non-NULL values and whether the
    column is constant (0 or 1 distinct values) and so carries no information.

    Text compares exactly; all NaN values count as one value. Each distinct count
    is computed with partial (map-side) deduplication before the shuffle.
    """
    cols = list(cols)
    wide = df.agg(*[F.count_distinct(F.col(c)).alias(c) for c in cols])
    out = wide.select(
        F.inline(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("n_distinct")) for c in cols])
        )
    )
    return out.withColumn("is_constant", F.col("n_distinct") <= 1)


def drop_constant(df: DataFrame, cols: Iterable[str] | None = None) -> DataFrame:
    """Drop the columns that hold a single value (checked with one min/max pass).
    All NaN values count as one value, as in ``constant_columns``."""
    cols = list(cols) if cols is not None else df.columns
    row = df.agg(
        *[F.min(F.col(c)).eqNullSafe(F.max(F.col(c))).alias(f"one_{i}") for i, c in enumerate(cols)],
    ).collect()[0]
    constant = [c for i, c in enumerate(cols) if row[f"one_{i}"]]
    return df.drop(*constant)
