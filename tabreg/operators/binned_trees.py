"""Regression trees for large tables, grown from sums per cell instead of from rows.

A tree with ``maxBins`` bins sees of a number only the bin that it falls in, so all rows
in the same bins, a cell, always go the same way. Splits depend on nothing but each cell's
weight and mean label. One pass over the rows sums up the cells, of every fold and every
number of bins at once; the trees are then grown from the cells, each in a task of its own.
The cells' number is bounded by the bins, so the fits don't grow with the table.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabreg.operators.tuning import GridSearch, param_grid

# Bins are cut between the values at this many evenly spaced ranks of a slot.
RANKS = 10_000
CELLS_PER_TASK = 20_000
# A grown tree: per node its feature (-1: a leaf), the last bin that goes left, the left
# child (the right one follows it) and the mean label.
NODES = ["feature", "last_left", "child", "mean"]
NODE_TYPES = "feature array<int>, last_left array<int>, child array<int>, mean array<double>"
NO_FOLD = -1


@dataclass
class BinnedForest:
    """A fitted forest, or a single tree, over binned features; it predicts the mean of its trees."""

    cuts: list[np.ndarray]
    trees: list[tuple]
    features: str = "features"

    def transform(self, rows: DataFrame) -> DataFrame:
        bins, trees = _binner(self.cuts), self.trees

        def predicted(values: pd.Series) -> pd.Series:
            if values.empty:
                return pd.Series(dtype=float)
            cells, cell_of = np.unique(bins(np.stack(values.to_numpy())), axis=0, return_inverse=True)
            return pd.Series(np.mean([predict(tree, cells) for tree in trees], axis=0)[cell_of.ravel()])

        return rows.withColumn("prediction", F.pandas_udf(predicted, "double")(vector_to_array(F.col(self.features))))


def _binner(cuts: Sequence[np.ndarray]):
    """A function from rows of slot values to their bins, which tasks can take along."""

    def bins(x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(c, x[:, j]) for j, c in enumerate(cuts)]).astype(np.int32)

    return bins


def slot_values(rows: DataFrame, features: str = "features") -> list[np.ndarray]:
    """The values at evenly spaced ranks of every slot, the least and greatest included."""
    ranks = ", ".join(f"{i / RANKS}D" for i in range(RANKS + 1))
    slots = rows.select(F.posexplode(vector_to_array(F.col(features))).alias("slot", "value"))
    found = slots.groupBy("slot").agg(F.expr(f"percentile_approx(value, array({ranks}), {RANKS})").alias("at")).collect()
    return [np.asarray(r["at"]) for r in sorted(found, key=lambda r: r["slot"])]


def bin_cuts(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Cut points between at most ``max_bins`` bins: between all distinct values if these
    are few enough, else where each bin gets about the same share of the rows."""
    levels, counts = np.unique(values, return_counts=True)
    middles = (levels[1:] + levels[:-1]) / 2
    if len(levels) <= max_bins:
        return middles
    shares = np.arange(1, max_bins) * len(values) / max_bins
    at = np.unique(np.searchsorted(np.cumsum(counts)[:-1], shares))
    return middles[at[at < len(middles)]]


def cell_sums(
    rows: DataFrame, cuts: dict[int, list[np.ndarray]], estimator, fold_col: str, trees: int = 0, key: str = "listing_id"
) -> DataFrame:
    """Per number of bins, fold and cell: the rows (``n``), the sums of their labels
    (``s1``) and squared labels (``s2``); and for each of a forest's ``trees`` the rows
    that its random sample holds (``n_0``, ...) and the sum of their labels (``s_0``, ...)."""
    label, features = estimator.getLabelCol(), estimator.getFeaturesCol()
    binners = {b: _binner(own) for b, own in cuts.items()}
    names = ["n", "s1", "s2", *[f"n_{t}" for t in range(trees)], *[f"s_{t}" for t in range(trees)]]

    def sums(batches):
        cells = {b: {} for b in binners}
        totals = {b: np.zeros((1024, len(names))) for b in binners}
        for batch in batches:
            if not batch.num_rows:
                continue
            x = batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            y, fold = batch.column("y").to_numpy(zero_copy_only=False), batch.column("fold").to_numpy(zero_copy_only=False)
            values = np.column_stack([np.ones(len(y)), y, y * y])
            if trees:
                drawn = sample_counts(batch.column("draw").to_numpy(zero_copy_only=False), trees)
                values = np.hstack([values, drawn, drawn * y[:, None]])
            for b, bins in binners.items():
                codes = np.column_stack([fold, bins(x)]).astype(np.int32)
                order = np.lexsort(codes.T)
                codes = codes[order]
                starts = np.flatnonzero(np.r_[True, (codes[1:] != codes[:-1]).any(axis=1)])
                at = [cells[b].setdefault(code.tobytes(), len(cells[b])) for code in codes[starts]]
                while len(cells[b]) > len(totals[b]):
                    totals[b] = np.vstack([totals[b], np.zeros_like(totals[b])])
                totals[b][at] += np.add.reduceat(values[order], starts, axis=0)
        for b, known in cells.items():
            codes = np.frombuffer(b"".join(known), np.int32).reshape(len(known), -1)
            for i in range(0, len(known), CELLS_PER_TASK):
                part = codes[i : i + CELLS_PER_TASK]
                keys = [pa.array(np.full(len(part), b, np.int32)), pa.array(part[:, 0].copy()), pa.array(list(part[:, 1:].astype(float)))]
                own = totals[b][i : i + len(part)]
                yield pa.RecordBatch.from_arrays([*keys, *map(pa.array, own.T.copy())], ["bins", "fold", "cell", *names])

    schema = "bins int, fold int, cell array<double>, " + ", ".join(f"{c} double" for c in names)
    read = rows.select(
        F.col(fold_col).cast("int").alias("fold"),
        F.col(label).cast("double").alias("y"),
        vector_to_array(F.col(features)).alias("x"),
        *([F.xxhash64(F.lit(estimator.getSeed()), F.col(key)).alias("draw")] if trees else []),
    )
    return _summed(read.mapInArrow(sums, schema), "bins", "fold", "cell")


def sample_counts(draws: np.ndarray, trees: int) -> np.ndarray:
    """How often each row stands in the random sample of each tree: Poisson counts of mean
    1, as for a sample drawn with replacement.

    They follow from a row's random number alone, so samples depend neither on the order of
    the rows nor on their partitions."""
    x = draws.astype(np.uint64)[:, None] + np.arange(1, trees + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    shares = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(18)])
    return np.searchsorted(shares, (x >> np.uint64(11)) * 2.0**-53, side="right").astype(float)


def _summed(cells: DataFrame, *keys: str) -> DataFrame:
    return cells.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in cells.columns if c not in ("bins", "fold", "cell")])


def grow(cells: np.ndarray, n: np.ndarray, s: np.ndarray, depth: int, considered: int, rng: np.random.Generator) -> tuple:
    """A regression tree over cells of ``n`` rows with label sums ``s``, split by variance
    reduction; each split considers so many random features."""
    cells, n, s = cells[n > 0], n[n > 0], s[n > 0]
    node, first, size = np.zeros(len(n), int), 0, 1
    levels, width = [], int(cells.max(initial=0)) + 1
    for level in range(depth + 1):
        rows, total = np.bincount(node, n, size), np.bincount(node, s, size)
        best, feature, last_left = np.full(size, 1e-12) * total**2 / rows, np.full(size, -1), np.zeros(size, int)
        drawn = rng.random((size, cells.shape[1])).argsort(axis=1)[:, :considered]
        if considered == cells.shape[1]:
            drawn.sort(axis=1)  # the first of equally good features wins
        for own in drawn.T if level < depth else ():
            at = node * width + cells[np.arange(len(node)), own[node]]
            left, below = (np.bincount(at, v, size * width).reshape(size, width).cumsum(axis=1) for v in (n, s))
            right, above = rows[:, None] - left, total[:, None] - below
            with np.errstate(divide="ignore", invalid="ignore"):
                gain = np.where((left > 0) & (right > 0), below**2 / left + above**2 / right, -np.inf)
            cut = gain.argmax(axis=1)
            gain = gain[np.arange(size), cut] - total**2 / rows
            better = gain > best
            best[better], feature[better], last_left[better] = gain[better], own[better], cut[better]
        split = feature >= 0
        child = np.where(split, first + size + 2 * (np.cumsum(split) - 1), 0)
        levels.append((feature, last_left, child, total / rows))
        if not split.any():
            break
        inner = split[node]
        cells, n, s, node = cells[inner], n[inner], s[inner], node[inner]
        first, size, node = first + size, 2 * int(split.sum()), child[node] - first - size + (cells[np.arange(len(node)), feature[node]] > last_left[node])
    return tuple(np.concatenate(parts) for parts in zip(*levels))


def predict(tree: tuple, cells: np.ndarray) -> np.ndarray:
    """A tree's mean label for each cell."""
    feature, last_left, child, mean = tree
    at = np.zeros(len(cells), int)
    while (inner := np.flatnonzero(feature[at] >= 0)).size:
        own = at[inner]
        at[inner] = child[own] + (cells[inner, feature[own]] > last_left[own])
    return mean[at]


def cross_validate(
    train: DataFrame, estimator, spec: Sequence[tuple[str, list]], fold_col: str = "fold", folds: int = 5, values: list[np.ndarray] | None = None
) -> GridSearch:
    """``tuning.cross_validate`` for a decision tree, in two passes over the rows however
    many points the grid has. The trees of all points and folds are grown at once. A caller
    with the ``slot_values`` of the rows saves the first pass."""
    maps = param_grid(estimator, spec)
    bins, depths = ([estimator.extractParamMap(m)[p] for m in maps] for p in (estimator.maxBins, estimator.maxDepth))
    values = slot_values(train, estimator.getFeaturesCol()) if values is None else values
    cuts = {b: [bin_cuts(v, b) for v in values] for b in sorted(set(bins))}
    seed = estimator.getSeed() % 2**63

    def grown(key, cells):
        point, left_out = map(int, key)
        codes, held_out = np.stack(cells["cell"].to_numpy()).astype(int), (cells["fold"] == left_out).to_numpy()
        n, s1, s2 = (cells[c].to_numpy() for c in ("n", "s1", "s2"))
        if held_out.all() or (left_out != NO_FOLD and not held_out.any()):
            return pd.DataFrame(columns=["point", "left_out", "rmse", *NODES])
        used = ~held_out
        tree = grow(codes[used], n[used], s1[used], depths[point], codes.shape[1], np.random.default_rng(seed))
        scored = held_out if left_out != NO_FOLD else used
        p, n, s1, s2 = predict(tree, codes[scored]), n[scored], s1[scored], s2[scored]
        rmse = math.sqrt(max((s2 - 2 * p * s1 + p * p * n).sum(), 0.0) / n.sum())
        return pd.DataFrame([(point, left_out, rmse, *tree)], columns=["point", "left_out", "rmse", *NODES])

    fits = [(i, k, bins[i]) for i in range(len(maps)) for k in [*range(folds), NO_FOLD]]
    tasks = train.sparkSession.createDataFrame(fits, "point int, left_out int, bins int")
    cells = cell_sums(train, cuts, estimator, fold_col).join(F.broadcast(tasks), "bins").repartition(len(fits), "point", "left_out")
    trees = cells.groupBy("point", "left_out").applyInPandas(grown, f"point int, left_out int, rmse double, {NODE_TYPES}").persist()
    found = trees.where(F.col("left_out") != NO_FOLD).groupBy("point").agg(F.avg("rmse")).collect()
    if not found:
        raise ValueError("no rows to fit on")
    # Equal trees have equal errors but for rounding, which must not settle a tie.
    metrics = [float(f"{m:.12g}") for _, m in sorted(found)]
    best = int(np.argmin(metrics))
    tree = trees.where((F.col("point") == best) & (F.col("left_out") == NO_FOLD)).first()
    trees.unpersist()
    return GridSearch(metrics, best, BinnedForest(cuts[bins[best]], [tuple(np.asarray(tree[c]) for c in NODES)], estimator.getFeaturesCol()), maps)
