"""Ordering: global sorts with gapless positions, top-k and previews."""

from __future__ import annotations

import math
import sys
from collections import Counter
from collections.abc import Sequence
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabreg.session import work_dir

LARGEST = sys.float_info.max
NEXT_LARGEST = math.nextafter(LARGEST, 0.0)


def sort_with_position(df: DataFrame, order: Sequence[Column], position: str = "position") -> DataFrame:
    """Sort globally and number the rows 1..n without gaps, fully distributed.

    Rows with equal sort keys are ordered by a hash of the whole row, so a value
    that holds a third of the table is still spread over many range partitions
    instead of landing in one task. Copies of a row hash alike and stay adjacent.

    The rows are range-partitioned and sorted within partitions, so partition
    ``p`` holds only rows ordered before those of ``p + 1``. A row's position is
    the number of rows in earlier partitions plus its offset inside its own
    partition. Range bounds come from a sample that may differ between two
    evaluations, so the sorted, tagged rows are checkpointed once to the shared
    checkpoint folder and both the per-partition counts and the numbering read
    that single copy; this also cuts the lineage, so a lost executor cannot make
    a recomputed partition disagree with the counts. No step gathers the table
    in one task, unlike a window without ``PARTITION BY``.
    """
    spark = df.sparkSession
    parts = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    cols = list(df.columns)
    hashed = df.withColumn("_h", F.xxhash64(*[F.col(c) for c in cols]))
    keys = list(order) + [F.col("_h")]
    ranged = hashed.repartitionByRange(parts, *keys).sortWithinPartitions(*keys)
    tagged = ranged.withColumn("_pid", F.spark_partition_id()).withColumn("_rid", F.monotonically_increasing_id())
    # monotonically_increasing_id puts the partition index in the upper 31 bits and
    # the row's index within its partition in the lower 33 bits.
    tagged = tagged.withColumn("_local", F.col("_rid") - F.shiftleft(F.col("_pid").cast("bigint"), 33))
    work_dir(spark)
    tagged = tagged.checkpoint(eager=True)
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.select(
        "_pid",
        F.coalesce(
            F.sum("_cnt").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    # One row per partition: small by construction, so broadcasting it is safe.
    joined = tagged.join(F.broadcast(offsets), "_pid")
    return joined.select((F.col("_offset") + F.col("_local") + F.lit(1)).cast("bigint").alias(position), *cols)


def sort_by_number(df: DataFrame, column: str, position: str = "position") -> DataFrame:
    """Sort globally by a numeric column, NULLs first and NaN last, and number the rows 1..n without gaps.

    Unlike ``sort_with_position`` this writes no copy of the rows. Quantiles of the column cut
    it into ranges of like size; as they are constants of the plan, every evaluation deals the
    rows alike, so the rows per range can be counted beforehand. A value that takes up several
    ranges is spread over them by a hash of the row. ``df`` is read three times, twice only for
    ``column`` and the hash, and must give the same rows each time.
    """
    spark = df.sparkSession
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism, 2)
    value = F.col(column).cast("double")
    finite = F.greatest(F.lit(-NEXT_LARGEST), F.least(F.lit(NEXT_LARGEST), value))
    number = F.when(value.isNull(), -LARGEST).when(F.isnan(value), LARGEST).otherwise(finite)
    shares = [i / parts for i in range(1, parts)]
    cuts = df.agg(F.percentile_approx(number, shares, 100 * parts)).first()[0] or [0.0]
    repeats = sorted(Counter(cuts).items())
    values = [v for v, _ in repeats]
    upto = [0, *accumulate(n for _, n in repeats)]  # cuts up to and including each value

    cutter = Bucketizer(splits=[float("-inf"), *values, float("inf")], inputCol="_number", outputCol="_cut")
    hashed = df.select("*", number.alias("_number"), F.xxhash64(*df.columns).alias("_hash"))
    at = F.col("_cut").cast("int")  # how many of the values are not above the number
    before = F.get(F.lit(upto), at - 1)
    spread = F.floor((F.col("_hash") / 2.0**64 + 0.5) * (F.get(F.lit(upto), at) - before + 1))
    on_cut = F.col("_number") == F.get(F.lit(values), at - 1)
    part = F.when(on_cut, F.least(before + spread, F.get(F.lit(upto), at))).otherwise(F.get(F.lit(upto), at))
    dealt = cutter.transform(hashed).withColumn("_part", part.cast("int"))

    sizes = {r["_part"]: r["count"] for r in dealt.groupBy("_part").count().collect()}  # one row per range
    starts = [0, *accumulate(sizes.get(p, 0) for p in range(parts))]
    within = Window.partitionBy("_part").orderBy(F.col("_number"), F.col("_hash"))
    place = F.get(F.lit(starts), F.col("_part")) + F.row_number().over(within)
    return dealt.repartitionById(parts, "_part").select(place.cast("bigint").alias(position), *df.columns)


def sort_by(df: DataFrame, cols: Sequence[str], ascending: bool = True) -> DataFrame:
    """Global sort (range shuffle, then a sort per partition); NULLs first when
    ascending, last when descending."""
    order = [F.col(c).asc_nulls_first() if ascending else F.col(c).desc_nulls_last() for c in cols]
    return df.orderBy(*order)


def top_k(df: DataFrame, column: str, key: str, k: int = 10, rank: str = "rank") -> DataFrame:
    """The ``k`` rows with the largest values, NULLs last, ties broken by ``key``.

    ``orderBy(...).limit(k)`` plans as a distributed top-k (each task keeps k rows),
    so only ``k`` rows per task are shuffled.
    """
    order = [F.col(column).desc_nulls_last(), F.col(key).asc_nulls_last()]
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(rank), *df.columns)


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """Any ``n`` rows (fewer if the table is smaller)."""
    return df.limit(n)
