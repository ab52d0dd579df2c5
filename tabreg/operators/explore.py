"""Exploration: value counts, grouped means, histograms, binned trends, skewness and
correlations - the numbers behind the study's charts, aggregated on the cluster
instead of sorting the whole table for a chart."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabreg.functions.columns import valid_number


def value_counts(df: DataFrame, column: str, count_name: str = "n") -> DataFrame:
    """Rows per distinct value; NULL forms its own group."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias(count_name))


def grouped_mean(df: DataFrame, value: str, keys: Iterable[str], prefix: str = "price") -> DataFrame:
    """Per group: rows, rows with a value, and the mean of the values.

    ``n`` counts all rows, ``n_<prefix>d`` those with a non-NULL value and
    ``mean_<prefix>`` their mean. Partial aggregation runs before the shuffle,
    so a hot group costs no more than a cold one.
    """
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.col(value)).alias(f"n_{prefix}d"),
        F.avg(F.col(value)).alias(f"mean_{prefix}"),
    )


def grouped_range(df: DataFrame, value: str, keys: Iterable[str], prefix: str = "price") -> DataFrame:
    """``grouped_mean`` plus the smallest and largest value per group."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.col(value)).alias(f"n_{prefix}d"),
        F.avg(F.col(value)).alias(f"mean_{prefix}"),
        F.min(F.col(value)).alias(f"min_{prefix}"),
        F.max(F.col(value)).alias(f"max_{prefix}"),
    )


def bin_start(column: str, width, as_type: str = "bigint"):
    """Lower edge of the fixed-width bin holding a value: ``floor(x / width) * width``."""
    return (F.floor(F.col(column) / F.lit(width)) * F.lit(width)).cast(as_type)


def histogram(df: DataFrame, column: str, width, bin_type: str = "bigint") -> DataFrame:
    """Rows per non-empty fixed-width bin."""
    return df.groupBy(bin_start(column, width, bin_type).alias("bin_start")).agg(F.count(F.lit(1)).alias("n"))


def binned_trend(df: DataFrame, x: str, y: str, width, bin_type: str = "bigint", name: str | None = None) -> DataFrame:
    """Count, mean, min and max of ``y`` per fixed-width bin of ``x``; rows with NULL
    ``y`` are left out."""
    name = name or y
    return (
        df.where(F.col(y).isNotNull())
        .groupBy(bin_start(x, width, bin_type).alias("bin_start"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg(F.col(y)).alias(f"mean_{name}"),
            F.min(F.col(y)).alias(f"min_{name}"),
            F.max(F.col(y)).alias(f"max_{name}"),
        )
    )


def skewness_of(df: DataFrame, column: str) -> DataFrame:
    """Count, mean and population skewness ``m3 / m2^1.5`` of a column; NULL when the
    column has no spread or no rows. A negative value is a left skew."""
    return df.agg(
        F.count(F.col(column)).alias("n"),
        F.avg(F.col(column)).cast("double").alias("mean"),
        F.skewness(F.col(column)).alias("skewness"),
    )


def _pearson(x, y):
    # Pearson r with NULL instead of a division error when a side is constant.
    return F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))


def correlation_matrix(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Pearson r for every ordered pair of numeric columns, diagonal included.

    Each pair uses the rows where both values are present and not NaN. Every
    unordered pair is computed once and mirrored, so the matrix is exactly
    symmetric; all pairs come from one aggregation pass.
    """
    cols = list(cols)
    clean = df.select(*[valid_number(c, df.schema[c].dataType).cast("double").alias(c) for c in cols])
    aggs = []
    pairs = []
    for i, a in enumerate(cols):
        for j in range(i, len(cols)):
            b = cols[j]
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            xa = F.when(both, F.col(a))
            xb = F.when(both, F.col(b))
            aggs.append(F.count_if(both).alias(f"n_{i}_{j}"))
            if i == j:
                # r(x, x) is 1 whenever x varies.
                aggs.append(F.when(F.stddev_pop(xa) > 0, F.lit(1.0)).alias(f"r_{i}_{j}"))
            else:
                aggs.append(_pearson(xa, xb).alias(f"r_{i}_{j}"))
            pairs.append((i, j))
    wide = clean.agg(*aggs)
    structs = []
    for i, j in pairs:
        for x, y in {(cols[i], cols[j]), (cols[j], cols[i])}:
            structs.append(
                F.struct(
                    F.lit(x).alias("x"),
                    F.lit(y).alias("y"),
                    F.col(f"n_{i}_{j}").cast("bigint").alias("n_pairs"),
                    F.col(f"r_{i}_{j}").cast("double").alias("r"),
                )
            )
    return wide.select(F.inline(F.array(*structs)))


def label_correlation(df: DataFrame, cols: Iterable[str], label: str, name: str = "feature") -> DataFrame:
    """Pearson r of each column with the label over rows where both are present."""
    cols = list(cols)
    aggs = []
    for i, c in enumerate(cols):
        both = F.col(c).isNotNull() & F.col(label).isNotNull()
        x = F.when(both, F.col(c).cast("double"))
        y = F.when(both, F.col(label).cast("double"))
        aggs += [F.count_if(both).alias(f"n_{i}"), _pearson(x, y).alias(f"r_{i}")]
    wide = df.agg(*aggs)
    return wide.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias(name),
                        F.col(f"n_{i}").cast("bigint").alias("n_pairs"),
                        F.col(f"r_{i}").cast("double").alias("r"),
                    )
                    for i, c in enumerate(cols)
                ]
            )
        )
    )
