"""Grid searches, the three model studies and the study's leaderboard.

Every search uses the same seeded split and hash folds, so results of different
families are comparable and repeatable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabreg.operators import binned_forests, binned_trees, evaluate, models, moments, tuning
from tabreg.plans.listings import counted_fill, typed_listings
from tabreg.plans.models import ModelFrames, compact_model_frames, pca_model_frames

FAMILIES = {
    "linear": (models.linear_regression, tuning.LINEAR_GRID),
    "pca_linear": (models.linear_regression, tuning.LINEAR_GRID),
    "forest": (models.random_forest, tuning.FOREST_GRID),
    "tree": (models.decision_tree, tuning.TREE_GRID),
}

# Searches that don't read all rows again for every fit.
SEARCHES = {
    "linear": moments.cross_validate,
    "pca_linear": moments.cross_validate,
    "forest": binned_forests.cross_validate,
    "tree": binned_trees.cross_validate,
}


def _frames(spark: SparkSession, data_dir: str, family: str) -> ModelFrames:
    if family == "pca_linear":
        return pca_model_frames(spark, data_dir, folds=True)
    return compact_model_frames(spark, data_dir, folds=True, dealt=family != "linear")


def grid_search(frames: ModelFrames, family: str, parallelism: int = tuning.FITTING_THREADS) -> tuning.GridSearch:
    """Cross-validate a family's grid; ``parallelism`` bounds the models fitted at a time
    that the driver holds. Trees and forests are grown in tasks, so it doesn't concern them."""
    make, spec = FAMILIES[family]
    own = {"values": frames.slot_values} if family in ("forest", "tree") else {"parallelism": parallelism}
    return SEARCHES[family](frames.train, make(), spec, **own)


def _grid_results(spark: SparkSession, data_dir: str, family: str) -> DataFrame:
    with _frames(spark, data_dir, family) as frames:
        found = grid_search(frames, family)
    return tuning.grid_frame(spark, FAMILIES[family][1], found.avgMetrics)


def linear_grid_cv_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold RMSE of the 18-point elastic-net grid on compact features."""
    return _grid_results(spark, data_dir, "linear")


def pca_linear_grid_cv_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold RMSE of the 18-point elastic-net grid on two principal components."""
    return _grid_results(spark, data_dir, "pca_linear")


def forest_grid_cv_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold RMSE of the 9-point random forest grid."""
    return _grid_results(spark, data_dir, "forest")


def tree_grid_cv_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold RMSE of the 4-point decision tree grid."""
    return _grid_results(spark, data_dir, "tree")


def best_grid_params(spark: SparkSession, data_dir: str, parallelism: int = tuning.FITTING_THREADS) -> DataFrame:
    """The winning point and its mean validation RMSE for each family."""
    found = {}
    for families in (["linear", "forest", "tree"], ["pca_linear"]):
        with _frames(spark, data_dir, families[-1]) as frames:
            found |= {family: grid_search(frames, family, parallelism) for family in families}
    rows = []
    for family in ["linear", "pca_linear", "forest", "tree"]:
        best = tuning.best_point(FAMILIES[family][1], found[family].avgMetrics)
        rows.append(
            (
                family,
                best.get("regParam"),
                best.get("fitIntercept"),
                best.get("elasticNetParam"),
                best.get("numTrees"),
                best.get("maxDepth"),
                best.get("maxBins"),
                best["cv_rmse"],
            )
        )
    schema = (
        "family string, reg_param double, fit_intercept boolean, elastic_net double, "
        "num_trees int, max_depth int, max_bins int, cv_rmse double"
    )
    return spark.createDataFrame(rows, schema)


def holdout_search_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 18-point linear grid tuned on one 75/25 split of the training rows."""
    with compact_model_frames(spark, data_dir) as frames:
        tvs_model = tuning.holdout_search(frames.train, models.linear_regression(), tuning.LINEAR_GRID)
    return tuning.grid_frame(spark, tuning.LINEAR_GRID, tvs_model.validationMetrics, "validation_rmse")


def _study_row(frames: ModelFrames, family: str, parallelism: int = tuning.FITTING_THREADS) -> DataFrame:
    """Tune by five-fold validation, refit the winner on all training rows, score the
    test rows and report held-out metrics in one row, computed here."""
    found = grid_search(frames, family, parallelism)
    report = evaluate.test_report(models.score(found.bestModel, frames.test))
    report = report.select(F.lit(family).alias("model"), F.lit(float(min(found.avgMetrics))).alias("cv_rmse"), *report.columns)
    return report.sparkSession.createDataFrame(report.collect(), report.schema)


def study(spark: SparkSession, data_dir: str, family: str) -> DataFrame:
    """One family's whole study over the landed listings."""
    with _frames(spark, data_dir, family) as frames:
        return _study_row(frames, family)


def linear_price_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """The linear job: tune the 18-point elastic-net grid, refit, score the test rows."""
    return study(spark, data_dir, "linear")


def pca_linear_price_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """The PCA variant: the same grid on two principal components, refit, score."""
    return study(spark, data_dir, "pca_linear")


def forest_price_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """The random forest job: tune the 9-point grid, refit, score the test rows."""
    return study(spark, data_dir, "forest")


def tree_price_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """The decision tree job: tune the 4-point grid, refit, score the test rows."""
    return study(spark, data_dir, "tree")


def price_model_leaderboard(spark: SparkSession, data_dir: str, parallelism: int = tuning.FITTING_THREADS) -> DataFrame:
    """The three compact-feature studies ranked by held-out RMSE (ties by name).

    Missing values are counted and logged before and after filling. The rows are filled,
    encoded and split once for all three."""
    filled, gaps = counted_fill(typed_listings(spark, data_dir))
    gaps.log()
    with compact_model_frames(spark, data_dir, folds=True, filled=filled) as frames:
        parts = [_study_row(frames, family, parallelism) for family in ["forest", "tree", "linear"]]
    board = parts[0].unionByName(parts[1]).unionByName(parts[2])
    place = F.row_number().over(Window.orderBy(F.col("test_rmse").asc_nulls_last(), F.col("model")))
    return board.select(place.cast("int").alias("place"), *board.columns)
