"""Connected components of a distributed link table, and link reduction inside a task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabreg.session import work_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Components of the undirected graph in the first two (integer) columns of ``links``.

    Returns ``node, component`` for every linked node; ``component`` is the smallest
    node reachable. Alternating large-star and small-star steps hang every node from
    the smallest neighbour it knows until only stars are left; each round is cut from
    its lineage by a checkpoint. Links to itself and links with NULL are ignored.
    """
    a, b = links.columns[:2]
    work_dir(links.sparkSession)
    edges = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct().checkpoint()
    while not _only_stars(edges):
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("low"))
        edges = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        lowest = edges.groupBy("u").agg(F.min("v").alias("low"))
        hung = edges.join(lowest, "u").select(F.explode(F.array("u", "v")).alias("u"), F.col("low").alias("v"))
        edges = hung.where("u <> v").distinct().checkpoint()
    nodes = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return nodes.unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())


def _only_stars(edges: DataFrame) -> bool:
    """Whether every node hangs from one root and no root hangs from another."""
    ends = edges.select("u", F.lit(1).alias("below"), F.lit(0).alias("above")).unionByName(
        edges.select(F.col("v").alias("u"), F.lit(0).alias("below"), F.lit(1).alias("above"))
    )
    per_node = ends.groupBy("u").agg(F.sum("below").alias("below"), F.max("above").alias("above"))
    return per_node.where("below > 1 or below = 1 and above = 1").isEmpty()


def spanning_roots(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Local components of a bipartite link matrix, as one label per row and per column.

    Rows and columns of one local component share a label, the smallest row position
    in it; unlinked ones get -1. A dense block so yields at most one link per node.
    """
    rows, cols = linked.shape
    left = np.where(linked.any(axis=1), np.arange(rows), rows)
    while True:
        right = np.where(linked, left[:, None], rows).min(axis=0, initial=rows)
        lower = np.minimum(left, np.where(linked, right[None, :], rows).min(axis=1, initial=rows))
        if (lower == left).all():
            return np.where(left < rows, left, -1), np.where(right < rows, right, -1)
        left = lower
