"""Hyperparameter search: grid presets, k-fold cross-validation and hold-out search.

Folds come from a seeded hash of the row key (a fold column), so they do not
depend on partitioning, and copies of a row always fall in the same fold.
Grid points are fitted in parallel threads on the shared, persisted training set.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.regression import RandomForestRegressor
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.util import inheritable_thread_target

# The study's grids, as (parameter, values) in the order they are listed; the
# first parameter varies slowest.
LINEAR_GRID = [("regParam", [0.5, 0.1, 0.01]), ("fitIntercept", [True, False]), ("elasticNetParam", [0.5, 0.7, 1.0])]
FOREST_GRID = [("numTrees", [15, 20, 25]), ("maxDepth", [20]), ("maxBins", [23, 27, 30])]
TREE_GRID = [("maxBins", [40, 60]), ("maxDepth", [20, 30])]

# Output names of the grid parameters.
PARAM_NAMES = {
    "regParam": "reg_param",
    "fitIntercept": "fit_intercept",
    "elasticNetParam": "elastic_net",
    "numTrees": "num_trees",
    "maxDepth": "max_depth",
    "maxBins": "max_bins",
}
PARAM_TYPES = {
    "regParam": T.DoubleType(),
    "fitIntercept": T.BooleanType(),
    "elasticNetParam": T.DoubleType(),
    "numTrees": T.IntegerType(),
    "maxDepth": T.IntegerType(),
    "maxBins": T.IntegerType(),
}


# Models fitted at a time unless the caller says otherwise. The driver holds all of them,
# so the number doesn't follow the size of the cluster.
FITTING_THREADS = 4


def param_grid(estimator, spec: Sequence[tuple[str, list]]):
    builder = ParamGridBuilder()
    for name, values in spec:
        builder = builder.addGrid(estimator.getParam(name), list(values))
    return builder.build()


def rmse_evaluator(label: str = "price") -> RegressionEvaluator:
    return RegressionEvaluator(labelCol=label, predictionCol="prediction", metricName="rmse")


@dataclass
class GridSearch:
    """Result of a k-fold grid search: the mean validation RMSE of every grid point
    (in grid order), the winning point's index and the winner refitted on all rows."""

    avgMetrics: list[float]
    bestIndex: int
    bestModel: object
    paramMaps: list


def cross_validate(
    train: DataFrame,
    estimator,
    spec: Sequence[tuple[str, list]],
    fold_col: str = "fold",
    folds: int = 5,
    label: str = "price",
    parallelism: int = FITTING_THREADS,
) -> GridSearch:
    """Fit every grid point on k - 1 folds, score the k-th, average; the winner
    (lowest mean RMSE, first on ties) is refitted on all training rows.

    All fits are submitted to one pool of threads, so a small grid still keeps the
    cluster busy: Spark's ``CrossValidator`` only runs the points of one fold at a time.
    Forests that differ only in their number of trees are fitted once, with the most
    trees: every tree is grown on its own, so the first m of them are a forest of m. The
    training rows should be persisted by the caller; each fold is a filter over them.
    """
    maps = param_grid(estimator, spec)
    sides = [
        (train.where(F.col(fold_col) != F.lit(k)), train.where(F.col(fold_col) == F.lit(k))) for k in range(folds)
    ]
    nested = nested_forests(maps) if isinstance(estimator, RandomForestRegressor) else {i: [i] for i in range(len(maps))}

    def fit_and_score(task: tuple[int, int]) -> dict[int, float]:
        k, i = task
        fit_rows, held_out = sides[k]
        model = estimator.fit(fit_rows, maps[i])
        if nested[i] == [i]:
            return {i: rmse_evaluator(label).evaluate(model.transform(held_out))}
        sizes = [maps[j][estimator.numTrees] for j in nested[i]]
        return dict(zip(nested[i], forest_prefix_rmse(model, held_out, sizes, label)))

    tasks = [(k, i) for k in range(folds) for i in nested]
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        scores = list(pool.map(inheritable_thread_target(train.sparkSession)(fit_and_score), tasks))
    metrics = np.zeros(len(maps))
    for found in scores:
        for i, rmse in found.items():
            metrics[i] += rmse / folds
    best = int(np.argmin(metrics))
    best_model = estimator.fit(train, maps[best])
    return GridSearch([float(m) for m in metrics], best, best_model, maps)


def nested_forests(maps: list[dict]) -> dict[int, list[int]]:
    """Grid points that differ only in ``numTrees``, under the one with the most trees."""
    alike: dict[tuple, list[int]] = {}
    trees = [next((v for p, v in m.items() if p.name == "numTrees"), 0) for m in maps]
    for i, m in enumerate(maps):
        alike.setdefault(tuple(sorted((p.name, v) for p, v in m.items() if p.name != "numTrees")), []).append(i)
    return {max(points, key=lambda i: trees[i]): points for points in alike.values()}


def forest_prefix_rmse(model, rows: DataFrame, sizes: Sequence[int], label: str = "price") -> list[float]:
    """RMSE on ``rows`` of the forests made of a fitted forest's first ``m`` trees, for each
    ``m`` in ``sizes``; every tree scores the rows once."""
    scored = rows.select(label, model.getFeaturesCol())
    for i, tree in enumerate(model.trees[: max(sizes)]):
        scored = tree.setFeaturesCol(model.getFeaturesCol()).setPredictionCol(f"tree_{i}").transform(scored)
    errors = [sum(F.col(f"tree_{i}") for i in range(m)) / m - F.col(label) for m in sizes]
    row = scored.agg(*[F.sqrt(F.avg(e * e)).alias(f"rmse_{j}") for j, e in enumerate(errors)]).first()
    return list(row)


def holdout_search(
    train: DataFrame, estimator, spec, train_ratio: float = 0.75, label: str = "price", seed: int = 12345, parallelism: int = FITTING_THREADS
):
    """Tune on one random split of the training rows instead of k folds."""
    tvs = TrainValidationSplit(
        estimator=estimator,
        estimatorParamMaps=param_grid(estimator, spec),
        evaluator=rmse_evaluator(label),
        trainRatio=train_ratio,
        seed=seed,
        parallelism=parallelism,
    )
    return tvs.fit(train)


def grid_rows(spec: Sequence[tuple[str, list]], metrics: Sequence[float]) -> list[tuple]:
    """(params..., metric, is_best) per grid point, in grid order."""
    maps = [[]]
    for _, values in spec:
        maps = [m + [v] for m in maps for v in values]
    best = int(np.argmin(np.asarray(metrics)))
    return [tuple(m) + (float(metric), i == best) for i, (m, metric) in enumerate(zip(maps, metrics))]


def grid_frame(spark: SparkSession, spec, metrics, metric_name: str = "cv_rmse") -> DataFrame:
    """The per-point results as a small DataFrame (one row per grid point)."""
    fields = [T.StructField(PARAM_NAMES[name], PARAM_TYPES[name]) for name, _ in spec]
    fields += [T.StructField(metric_name, T.DoubleType()), T.StructField("is_best", T.BooleanType())]
    return spark.createDataFrame(grid_rows(spec, metrics), T.StructType(fields))


def best_point(spec, metrics) -> dict:
    rows = grid_rows(spec, metrics)
    names = [name for name, _ in spec]
    for r in rows:
        if r[-1]:
            return dict(zip(names, r[:-2])) | {"cv_rmse": r[-2]}
    raise ValueError("empty grid")
