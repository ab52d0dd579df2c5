"""Column profiles of a growing table from stored summaries of its load months.

A summary holds counts, moments, extremes and two mergeable sketches per column. A new
month is summarised alone; profiles of everything loaded so far merge the summaries.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tabreg.functions.columns import is_missing, valid_number
from tabreg.operators.profile import NUMERIC

QUANTILE_K = 800  # rank error of about 0.4 %
DISTINCT_LG_K = 12  # standard error of about 1.6 %


def summarise_months(df: DataFrame, time: str, cols: Sequence[str]) -> DataFrame:
    """One row per month of ``time`` and column of ``cols``, from one pass over ``df``."""
    aggs = []
    for c in cols:
        kind = df.schema[c].dataType
        number = valid_number(c, kind).cast("double") if isinstance(kind, NUMERIC) else F.lit(None).cast("double")
        values = {
            "n_values": F.count(c),
            "missing": F.count_if(is_missing(c, kind)),
            "n": F.count(number),
            "mean": F.avg(number),
            "squares": F.var_pop(number) * F.count(number),
            "min_value": F.min(number),
            "max_value": F.max(number),
            "quantiles": F.kll_sketch_agg_double(number, F.lit(QUANTILE_K)),
            "distinct": F.hll_sketch_agg(F.concat(F.lit("="), F.col(c).cast("string")), F.lit(DISTINCT_LG_K)),  # the sketch skips empty texts
        }
        aggs.append(F.struct(F.lit(c).alias("column_name"), *[v.alias(name) for name, v in values.items()]).alias(f"_{len(aggs)}"))
    months = df.groupBy(F.trunc(F.to_date(time), "MM").alias("month")).agg(*aggs)
    return months.select("month", F.inline(F.array(*[f"_{i}" for i in range(len(cols))])))


def store_months(df: DataFrame, path: str, time: str, cols: Sequence[str], since: dt.date | None = None, until: dt.date | None = None) -> None:
    """Add the summaries of the months from ``since`` up to, not including, ``until`` to ``path``.

    Only rows of these months are read. Storing a month again replaces its summary.
    """
    if since is not None:
        df = df.where(F.col(time) >= F.lit(since))
    if until is not None:
        df = df.where(F.col(time) < F.lit(until))
    summaries = summarise_months(df, time, cols)
    summaries.coalesce(1).write.partitionBy("month").option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(path)


def running_profiles(summaries: DataFrame) -> DataFrame:
    """Profile of all rows up to the end of each month, per column.

    Returns ``month, column_name`` and the columns of ``profile_columns``. A month's row
    depends on its own and earlier summaries alone.
    """
    so_far = Window.partitionBy("column_name").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    # Means are taken from the first known one, so that squares of large numbers don't cancel.
    origin = F.first("mean", ignorenulls=True).over(Window.partitionBy("column_name").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    shifted = summaries.withColumn("origin", origin).withColumn("off", F.col("mean") - F.col("origin"))
    merged = shifted.select(
        "month",
        "column_name",
        "origin",
        *[F.sum(c).over(so_far).alias(c) for c in ("n_values", "missing", "n")],
        F.sum(F.col("n") * F.col("off")).over(so_far).alias("offs"),
        F.sum(F.col("squares") + F.col("n") * F.col("off") * F.col("off")).over(so_far).alias("squares"),
        F.min("min_value").over(so_far).alias("min_value"),
        F.max("max_value").over(so_far).alias("max_value"),
        F.kll_merge_agg_double("quantiles").over(so_far).alias("quantiles"),
        F.hll_union_agg("distinct").over(so_far).alias("distinct"),
    )
    off = F.try_divide("offs", "n")
    spread = F.greatest(F.col("squares") - F.col("n") * off * off, F.lit(0.0))
    quartiles = [F.when(F.col("n") > 0, F.kll_sketch_get_quantile_double("quantiles", F.lit(q))).alias(name) for q, name in ((0.25, "q1"), (0.5, "median"), (0.75, "q3"))]
    return merged.select(
        "month",
        "column_name",
        "n_values",
        "missing",
        (F.col("origin") + off).alias("mean"),
        F.when(F.col("n") > 1, F.sqrt(spread / (F.col("n") - 1))).alias("stddev"),
        "min_value",
        *quartiles,
        "max_value",
        F.hll_sketch_estimate("distinct").alias("approx_distinct"),
    )
