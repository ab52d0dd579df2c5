"""Ranges around an estimate that hold the true value with a stated probability."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabreg.operators import models

LEAF_ROWS = 100  # enough for the outer twentieths of a leaf to be more than a few rows
MAX_DEPTH = 8


def value_ranges(train: DataFrame, rows: DataFrame, label: str = "price", share: float = 0.9, features: str = "features") -> DataFrame:
    """``rows`` with ``prediction``, ``low`` and ``high``, learned from ``train``.

    A regression tree puts like rows together. The middle ``share`` of the training labels in a
    row's leaf is its range, and their mean, moved into the range where it lies outside, the
    estimate. So ranges are narrow where labels agree and wide where they don't. Labels are not NULL.
    """
    tree = models.decision_tree(label, features, maxDepth=MAX_DEPTH, minInstancesPerNode=LEAF_ROWS, leafCol="_leaf").fit(train)
    tail = (1 - share) / 2
    bounds = F.percentile_approx(F.col(label).cast("double"), [tail, 1 - tail], 10000)
    leaves = tree.transform(train).groupBy("_leaf").agg(bounds.alias("_bounds"), F.avg(label).alias("_mean"))
    low, high = F.col("_bounds")[0], F.col("_bounds")[1]
    placed = tree.transform(rows).drop("prediction").join(F.broadcast(leaves), "_leaf")  # at most 2 ** MAX_DEPTH leaves
    return placed.select(*rows.columns, F.greatest(low, F.least(high, "_mean")).alias("prediction"), low.alias("low"), high.alias("high"))
