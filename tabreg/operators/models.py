"""Price models on Spark ML: estimator presets, fitting and scoring.

Training frames are persisted before fitting because every estimator makes
several passes (trees one per level). Tree learners cache each row's current
node id between levels instead of re-sending and re-walking the growing trees,
which makes deep trees several times faster; the cache is checkpointed to the
session's checkpoint folder every few levels to keep lineage short.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    LinearRegression,
    LinearRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabreg.functions.columns import percent_error

MODEL_SEED = 1
# Memory for one level's split statistics; a larger budget lets deep trees split
# all nodes of a level in fewer passes over the data.
TREE_MEMORY_MB = 1024


def linear_regression(label: str = "price", features: str = "features", **params) -> LinearRegression:
    """Elastic-net least squares; with the defaults, ordinary least squares with intercept."""
    base = dict(regParam=0.0, elasticNetParam=0.0, fitIntercept=True, standardization=True)
    base.update(params)
    return LinearRegression(labelCol=label, featuresCol=features, **base)


def decision_tree(label: str = "price", features: str = "features", **params) -> DecisionTreeRegressor:
    """One regression tree split by variance reduction."""
    base = dict(maxDepth=5, maxBins=32, impurity="variance", seed=MODEL_SEED, cacheNodeIds=True, maxMemoryInMB=TREE_MEMORY_MB)
    base.update(params)
    return DecisionTreeRegressor(labelCol=label, featuresCol=features, **base)


def random_forest(label: str = "price", features: str = "features", **params) -> RandomForestRegressor:
    """Mean of bagged regression trees, each split drawing a third of the features."""
    base = dict(
        numTrees=20,
        maxDepth=5,
        maxBins=32,
        featureSubsetStrategy="onethird",
        bootstrap=True,
        subsamplingRate=1.0,
        seed=MODEL_SEED,
        cacheNodeIds=True,
        maxMemoryInMB=TREE_MEMORY_MB,
    )
    base.update(params)
    return RandomForestRegressor(labelCol=label, featuresCol=features, **base)


def boosted_trees(label: str = "price", features: str = "features", **params) -> GBTRegressor:
    """Gradient-boosted regression trees fitted to squared-error residuals."""
    base = dict(maxIter=20, maxDepth=5, stepSize=0.1, maxBins=32, lossType="squared", seed=MODEL_SEED)
    base.update(params)
    return GBTRegressor(labelCol=label, featuresCol=features, **base)


def logistic_regression(label: str = "band", features: str = "features", **params) -> LogisticRegression:
    """Binomial logistic regression; unpenalised by default."""
    base = dict(regParam=0.0, elasticNetParam=0.0, family="binomial", fitIntercept=True)
    base.update(params)
    return LogisticRegression(labelCol=label, featuresCol=features, **base)


def score(model, df: DataFrame, label: str = "price", keep: tuple[str, ...] = ("listing_id",)) -> DataFrame:
    """Predictions for ``df`` with the signed percent error next to the label."""
    scored = model.transform(df)
    return scored.select(
        *keep,
        F.col(label),
        F.col("prediction").cast("double").alias("prediction"),
        percent_error("prediction", label).alias("per_error"),
    )


def coefficient_table(model: LinearRegressionModel, slot_names: list[str]):
    """(slot, term, coefficient) rows with the intercept as slot -1."""
    rows = [(-1, "intercept", float(model.intercept))]
    rows += [(i, name, float(c)) for i, (name, c) in enumerate(zip(slot_names, model.coefficients.toArray()))]
    return rows


def positive_probability(df: DataFrame, probability: str = "probability", name: str = "probability") -> DataFrame:
    return df.withColumn(name, vector_to_array(F.col(probability))[1])
