"""Column profiles: missing values, moments, quartiles, distinct counts and medians.

Every profile takes a list of columns and computes all of them in one
aggregation, then turns the single wide row into one row per column.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabreg.functions.columns import is_missing, valid_number

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def _is_numeric(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, NUMERIC)


def _long_form(wide: DataFrame, structs: list) -> DataFrame:
    return wide.select(F.inline(F.array(*structs)))


def flag_missing(df: DataFrame, cols: Iterable[str], keep: Iterable[str] = ()) -> DataFrame:
    """One boolean ``<col>_missing`` per column, never NULL, next to the ``keep`` columns."""
    return df.select(
        *keep,
        *[is_missing(c, df.schema[c].dataType).alias(f"{c}_missing") for c in cols],
    )


def missing_counts(df: DataFrame, cols: Iterable[str] | None = None) -> DataFrame:
    """Missing values per column (NULL, empty text, NaN), all in one pass."""
    cols = list(cols) if cols is not None else df.columns
    wide = df.agg(*[F.count_if(is_missing(c, df.schema[c].dataType)).alias(c) for c in cols])
    return _long_form(
        wide,
        [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("missing")) for c in cols],
    )


def approx_distinct(df: DataFrame, cols: Iterable[str] | None = None, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct non-NULL values per column (HyperLogLog++, relative
    standard deviation ``rsd``), all columns in one pass."""
    cols = list(cols) if cols is not None else df.columns
    wide = df.agg(*[F.approx_count_distinct(F.col(c), rsd).alias(c) for c in cols])
    return _long_form(
        wide,
        [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("approx_distinct")) for c in cols],
    )


def profile_columns(df: DataFrame, cols: Iterable[str] | None = None, accuracy: int = 10000, rsd: float = 0.02) -> DataFrame:
    """A typed summary per column in one pass.

    Counts and missing values for every column. For numeric columns, over the
    non-NULL non-NaN values: mean, sample standard deviation, min, approximate
    quartiles (relative rank error ``1 / accuracy``) and max; NULL for text.
    ``approx_distinct`` is a HyperLogLog++ estimate of the distinct non-NULL values.
    """
    cols = list(cols) if cols is not None else df.columns
    aggs = []
    for i, c in enumerate(cols):
        data_type = df.schema[c].dataType
        aggs.append(F.count(F.col(c)).alias(f"n_{i}"))
        aggs.append(F.count_if(is_missing(c, data_type)).alias(f"miss_{i}"))
        aggs.append(F.approx_count_distinct(F.col(c), rsd).alias(f"nd_{i}"))
        if _is_numeric(df, c):
            v = valid_number(c, data_type).cast("double")
            aggs += [
                F.avg(v).alias(f"mean_{i}"),
                F.stddev_samp(v).alias(f"sd_{i}"),
                F.min(v).alias(f"min_{i}"),
                F.max(v).alias(f"max_{i}"),
                F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy).alias(f"q_{i}"),
            ]
    wide = df.agg(*aggs)
    null = F.lit(None).cast("double")
    structs = []
    for i, c in enumerate(cols):
        numeric = _is_numeric(df, c)
        structs.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"n_{i}").cast("bigint").alias("n_values"),
                F.col(f"miss_{i}").cast("bigint").alias("missing"),
                (F.col(f"mean_{i}") if numeric else null).alias("mean"),
                (F.col(f"sd_{i}") if numeric else null).alias("stddev"),
                (F.col(f"min_{i}") if numeric else null).alias("min_value"),
                (F.col(f"q_{i}")[0] if numeric else null).alias("q1"),
                (F.col(f"q_{i}")[1] if numeric else null).alias("median"),
                (F.col(f"q_{i}")[2] if numeric else null).alias("q3"),
                (F.col(f"max_{i}") if numeric else null).alias("max_value"),
                F.col(f"nd_{i}").cast("bigint").alias("approx_distinct"),
            )
        )
    return _long_form(wide, structs)


def describe_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Count, mean, sample stddev, min and max per column, with min and max kept in
    the column's own type (``DataFrame.describe`` would return text)."""
    cols = list(cols)
    aggs = []
    for i, c in enumerate(cols):
        aggs += [
            F.count(F.col(c)).alias(f"n_{i}"),
            F.avg(F.col(c)).alias(f"mean_{i}"),
            F.stddev_samp(F.col(c)).alias(f"sd_{i}"),
            F.min(F.col(c)).alias(f"min_{i}"),
            F.max(F.col(c)).alias(f"max_{i}"),
        ]
    wide = df.agg(*aggs)
    return _long_form(
        wide,
        [
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"n_{i}").cast("bigint").alias("n_values"),
                F.col(f"mean_{i}").cast("double").alias("mean"),
                F.col(f"sd_{i}").cast("double").alias("stddev"),
                F.col(f"min_{i}").alias("min_value"),
                F.col(f"max_{i}").alias("max_value"),
            )
            for i, c in enumerate(cols)
        ],
    )


def approx_medians(df: DataFrame, cols: Iterable[str], accuracy: int = 10000) -> DataFrame:
    """Approximate median per column from a mergeable quantile sketch.

    The answer is a value of the column whose rank is within ``n / accuracy`` of
    the middle; memory per task is bounded by the sketch, not by the data.
    """
    cols = list(cols)
    aggs = []
    for i, c in enumerate(cols):
        aggs += [
            F.count(F.col(c)).alias(f"n_{i}"),
            F.percentile_approx(F.col(c).cast("double"), 0.5, accuracy).alias(f"m_{i}"),
        ]
    wide = df.agg(*aggs)
    return _long_form(
        wide,
        [
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"n_{i}").cast("bigint").alias("n_values"),
                F.col(f"m_{i}").cast("double").alias("approx_median"),
            )
            for i, c in enumerate(cols)
        ],
    )


def values_at_ranks(df: DataFrame, ranks: Mapping[str, Iterable[int]], counts: Mapping[str, int], accuracy: int = 10000) -> dict[tuple[str, int], float]:
    """The values at the given 0-based ``ranks`` of each column's ascending non-NULL values,
    of which it has ``counts``.

    Each turn takes three values near the rank from a quantile sketch of the range that still
    holds it, and counts the rows below and up to each of them. One of the three is the value
    sought, or they narrow the range to about ``4 / accuracy`` of its rows. Tasks hold sketches
    and counts only, however many distinct values there are.
    """
    found: dict[tuple[str, int], float] = {}
    # Per column and rank: the bounds (exclusive), and how many values lie up to the lower and below the upper one.
    open_ranges = {(c, k): (None, None, 0, counts[c]) for c, ks in ranks.items() for k in ks if 0 <= k < counts[c]}
    while open_ranges:
        sketches = []
        for (c, k), (low, high, start, end) in open_ranges.items():
            v = F.col(c).cast("double")
            inside = (F.lit(True) if low is None else v > low) & (F.lit(True) if high is None else v < high)
            share = (k - start + 0.5) / (end - start)
            shares = [max(share - 2 / accuracy, 0.0), share, min(share + 2 / accuracy, 1.0)]
            sketches.append(F.percentile_approx(F.when(inside, v), shares, accuracy))
        probes = [sorted(set(p)) for p in df.agg(*sketches).first()]
        columns = [F.col(c).cast("double") for c, _ in open_ranges]
        passed = iter(df.agg(*[F.count_if(test) for v, ps in zip(columns, probes) for p in ps for test in (v < p, v <= p)]).first())
        for (target, (low, high, start, end)), ps in zip(list(open_ranges.items()), probes):
            for p, below, up_to in [(p, next(passed), next(passed)) for p in ps]:
                if below <= target[1] < up_to:
                    found[target] = p
                elif up_to <= target[1]:
                    low, start = p, up_to
                elif below < end:
                    high, end = p, below
            open_ranges[target] = (low, high, start, end)
        open_ranges = {t: r for t, r in open_ranges.items() if t not in found}
    return found


def exact_medians(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Exact median per column, the mean of the two middle values for even counts; NULL
    for a column without values.

    The middle values are found by a few counting passes, which run at once.
    """
    cols = list(cols)
    counts = dict(zip(cols, df.agg(*[F.count(c) for c in cols]).first()))
    middle = {c: sorted({(n - 1) // 2, n // 2}) for c, n in counts.items()}
    values = values_at_ranks(df, middle, counts)
    medians = {c: sum(values[c, k] for k in middle[c]) / len(middle[c]) if n else None for c, n in counts.items()}
    return df.sparkSession.createDataFrame([(c, counts[c], medians[c]) for c in cols], "column_name string, n_values bigint, median double")
