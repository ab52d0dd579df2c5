"""Least-squares trends of a value inside every group, in aggregations alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _exact(value: Column) -> Column:
    return value.cast("decimal(20,0)")


def plane_fits(df: DataFrame, group: str, label: str, x: str, z: str) -> DataFrame:
    """Fit ``label = intercept + x_slope * x + z_slope * z`` within each ``group``.

    ``label``, ``x`` and ``z`` are integer columns without NULL. Returns ``group, n,
    x_slope, z_slope, r2``. The slopes and ``r2`` are NULL where more than one plane
    fits best, which is when all points lie on one line; ``r2`` also where ``label`` is
    constant. Rows are first summed per group and ``x``, so a group of any size costs a
    task one row per distinct ``x``; sums are exact integers, so nothing cancels out.
    """
    px, pz, py = (F.col(c).cast("long") for c in (x, z, label))
    cells = df.groupBy(F.col(group), px.alias("x")).agg(
        F.count("*").alias("n"),
        *[F.sum(_exact(v)).alias(name) for name, v in {"z": pz, "y": py, "zz": pz * pz, "yy": py * py, "zy": pz * py}.items()],
        F.min(pz).alias("low"),
        F.max(pz).alias("high"),
    )
    at, n = _exact(F.col("x")), _exact(F.col("n"))
    single = F.when(F.col("low") == F.col("high"), F.struct(at.alias("x"), _exact(F.col("low")).alias("z")))
    sums = {"x": at * n, "xx": _exact(F.col("x") * F.col("x")) * n, "xz": at * F.col("z"), "xy": at * F.col("y")}
    sums |= {name: F.col(name) for name in ("z", "y", "zz", "yy", "zy")}
    total = cells.groupBy(group).agg(
        F.sum(n).cast("decimal(20,0)").alias("n"),
        *[F.sum(v).alias(f"s_{name}") for name, v in sums.items()],
        F.count("*").alias("columns"),
        F.sort_array(F.collect_list(single)).alias("points"),
    )

    def moment(a: str, b: str) -> Column:
        return (F.col("n") * F.col(f"s_{a}{b}") - F.col(f"s_{a}") * F.col(f"s_{b}")).cast("double").alias(f"{a}{b}")

    first, last = F.get("points", F.lit(0)), F.element_at("points", -1)
    on_line = F.forall("points", lambda p: (p["x"] - first["x"]) * (last["z"] - first["z"]) == (p["z"] - first["z"]) * (last["x"] - first["x"]))
    # Two values of z at one x, and another x, span a plane; otherwise every x has one point.
    unique = (F.col("columns") > 1) & ((F.size("points") < F.col("columns")) | ~on_line)
    moments = total.select(group, F.col("n").cast("long").alias("n"), unique.alias("unique"), *[moment(*pair) for pair in ("xx", "xz", "xy", "zz", "zy", "yy")])
    spread = F.when(F.col("unique"), F.expr("xx * zz - xz * xz"))
    slopes = moments.select("*", F.try_divide(F.expr("zz * xy - xz * zy"), spread).alias("x_slope"), F.try_divide(F.expr("xx * zy - xz * xy"), spread).alias("z_slope"))
    return slopes.select(group, "n", "x_slope", "z_slope", F.try_divide(F.expr("x_slope * xy + z_slope * zy"), F.col("yy")).alias("r2"))
