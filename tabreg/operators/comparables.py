"""Value a row by the rows most like it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def plain_text(column: str) -> Column:
    """A text without surrounding spaces and the case of A to Z; NULL if nothing is left."""
    text = F.trim(F.translate(column, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
    return F.when(text != "", text)


def nearest_values(rows: DataFrame, key: str, alike: Sequence[str], position: str, value: str, k: int = 5) -> DataFrame:
    """``rows`` with ``comparables``: the values of the ``k`` nearest other rows.

    Candidates have a ``value`` and equal, non-NULL ``alike`` columns; the nearest in
    ``position`` are taken, ties by smaller ``key``, which must be unique. Rows at one
    position share their neighbours, so these are found once per position: each keeps its
    ``k + 1`` first rows, and looks at the ``k`` filled positions on either side. Groups of
    any size thus shrink to their distinct positions before they meet in a task.
    """
    place = [*alike, position]
    comparable = F.lit(True)
    for c in alike:
        comparable = comparable & F.col(c).isNotNull()
    known = rows.where(comparable)
    first = Window.partitionBy(*place).orderBy(F.col(value).isNull(), key)
    short = known.select(*place, key, value).withColumn("_rank", F.row_number().over(first)).where(F.col("_rank") <= k + 1)
    candidate = F.when(F.col(value).isNotNull(), F.struct(F.col(position).alias("at"), F.col(key).alias("key"), F.col(value).alias("value")))
    places = short.groupBy(*place).agg(F.collect_list(candidate).alias("_here"))
    along = Window.partitionBy(*alike)
    filled = F.size("_here") > 0
    places = places.withColumn("_filled", F.sum(filled.cast("long")).over(along.orderBy(position)))
    around = F.flatten(F.collect_list(F.when(filled, F.col("_here"))).over(along.orderBy("_filled").rangeBetween(-k, k)))
    by_distance = F.transform(around, lambda c: F.struct(F.abs(c["at"].cast("long") - F.col(position)).alias("distance"), c["key"].alias("key"), c["value"].alias("value")))
    places = places.select(*place, F.slice(F.sort_array(by_distance), 1, k + 1).alias("_near"))
    others = F.slice(F.filter("_near", lambda c: c["key"] != F.col(key)), 1, k)
    found = known.join(places, place).withColumn("comparables", F.transform(others, lambda c: c["value"])).drop("_near")
    none = F.array().cast(found.schema["comparables"].dataType)
    return found.select(*rows.columns, "comparables").unionByName(rows.where(~comparable).withColumn("comparables", none))


def array_median(values: Column) -> Column:
    """The middle value of a short array, or the mean of the two middle ones; NULL if empty."""
    ordered, n = F.sort_array(values), F.size(values)
    low, high = F.get(ordered, F.floor((n - 1) / 2).cast("int")), F.get(ordered, F.floor(n / 2).cast("int"))
    return F.when(n > 0, (low.cast("double") + high) / 2)
