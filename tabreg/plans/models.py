"""Price models of the study: data preparation, fits on the training side and
scores of the held-out side."""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabreg.functions.columns import truncate_to_int
from tabreg.operators import binned_forests, binned_trees, clean, evaluate, features, models, pca, ranges, split
from tabreg.operators.features import FeatureEncoder
from tabreg.plans.features import SPLIT_SEED, TEST_SHARE, compact_encoder, compact_rows, wide_rows
from tabreg.plans.listings import FILL_COLUMNS
from tabreg.session import work_dir

FOLDS = 5
PCA_COMPONENTS = 5
PREDICTION_COLUMNS = ["listing_id", "price", "prediction", "per_error"]


@dataclass
class ModelFrames:
    """Training and test rows that share one persisted, encoded copy.

    Use it in a ``with`` block around the fits and the scoring: the copy is released at its
    end, and what is read later is computed again from the source.
    """

    train: DataFrame
    test: DataFrame
    cached: DataFrame
    encoder: FeatureEncoder | None = None

    @cached_property
    def slot_values(self) -> list[np.ndarray]:
        """Ranked values of every training slot, which all searches of trees cut into bins."""
        return binned_trees.slot_values(self.train)

    def __enter__(self) -> ModelFrames:
        return self

    def __exit__(self, *error) -> None:
        self.cached.unpersist()


def model_partitions(rows: int) -> int:
    """Partitions for a training table: (rows / 20,000) to the power 2/3.

    Every tree level is a job of its own, so a small table wants few tasks, while the rows
    per task may grow slowly with the table: 33,000 rows get 2 partitions, 3.3 million 31
    and 3.3 billion about 3,000 of a million rows each.
    """
    return max(1, math.ceil((rows / 20_000) ** (2 / 3)))


def dealt_by_key(rows: DataFrame) -> DataFrame:
    """The rows in sorted partitions that depend on nothing but the rows themselves.

    Every task of a fit carries the plan behind its rows; the checkpoint keeps it short.
    """
    work_dir(rows.sparkSession)
    return rows.repartition(model_partitions(rows.count()), "listing_id").sortWithinPartitions("listing_id", "price").checkpoint()


def split_frames(rows: DataFrame, folds: bool = False, dealt: bool = True) -> ModelFrames:
    """Training and test rows by the seeded key hash (and, with ``folds``, a hash-based
    ``fold`` column for cross-validation).

    Spark's tree ensembles draw their samples partition by partition, so the rows are dealt
    by key into sorted partitions, as many as ``model_partitions`` gives for their number:
    results follow neither the number of cores nor the layout of the input. Bins of trees
    are cut at approximate ranks, which shift a little with the order of undealt rows.
    Least squares needs no ``dealt`` rows; they are then computed once, where they are.
    """
    cols = list(rows.columns)
    tagged = split.with_split(rows, "listing_id", SPLIT_SEED, TEST_SHARE)
    if folds:
        tagged = split.with_folds(tagged, "listing_id", FOLDS, SPLIT_SEED)
    (tagged,) = split.cache_splits(dealt_by_key(tagged) if dealt else tagged)
    train = tagged.where(F.col("split") == "train").select(*cols, *(["fold"] if folds else []))
    test = tagged.where(F.col("split") == "test").select(*cols)
    return ModelFrames(train, test, tagged)


def compact_model_frames(
    spark: SparkSession, data_dir: str, folds: bool = False, filled: DataFrame | None = None, dealt: bool = True
) -> ModelFrames:
    """Priced compact-feature rows, split; plus the fitted encoder."""
    encoded, encoder = compact_rows(spark, data_dir, filled)
    rows = encoded.where(F.col("price").isNotNull()).select("listing_id", "price", "features")
    return replace(split_frames(rows, folds, dealt), encoder=encoder)


def fit_wide_pca(spark: SparkSession, data_dir: str, k: int = PCA_COMPONENTS):
    """Principal components of the unscaled wide vectors over all filled rows."""
    rows, layout = wide_rows(spark, data_dir)
    rows = rows.select("listing_id", "price", "slot_indices", "slot_values")
    model = pca.fit_sparse_pca(rows, layout.size, k)
    return rows, model


def pca_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every wide row projected onto the first two components."""
    rows, model = fit_wide_pca(spark, data_dir)
    return pca.project(rows, model, ["listing_id", "price"], ["pc1", "pc2"])


def pca_model_frames(spark: SparkSession, data_dir: str, folds: bool = False) -> ModelFrames:
    """Priced rows of the two-component projection, split, with a vector column."""
    projected = pca_rows(spark, data_dir).where(F.col("price").isNotNull())
    assembled = VectorAssembler(inputCols=["pc1", "pc2"], outputCol="features").transform(projected)
    return split_frames(assembled.select("listing_id", "price", "features"), folds, dealt=False)


def _predictions(estimator, frames: ModelFrames) -> DataFrame:
    """Fit on the training side and score the test side. The scores are checkpointed, so
    reading them neither encodes the rows again nor needs the released copy."""
    work_dir(frames.test.sparkSession)
    with frames:
        model = estimator.fit(frames.train)
        return models.score(model, frames.test).select(*PREDICTION_COLUMNS).checkpoint()


def fit_price_pipeline(typed: DataFrame) -> PipelineModel:
    """The price forest with all of its preparation, fitted on typed listings.

    The model takes typed listings as they come: it fills gaps with the means learned here,
    encodes fuel type and gearbox by the levels seen here, and drops rows with a missing or
    unknown level. It can be saved, loaded and applied to a stream.
    """
    means = clean.fit_means(typed, FILL_COLUMNS)
    filled = clean.fill_mean(typed, FILL_COLUMNS, means)
    encoder = compact_encoder(filled)
    rows = encoder.transform(filled).where(F.col("price").isNotNull()).select("listing_id", "price", "features")
    dealt = dealt_by_key(rows).persist()
    forest = models.random_forest().fit(dealt)
    dealt.unpersist()
    fill = {c: f"coalesce({c}, {truncate_to_int(means[c])})" for c in FILL_COLUMNS}
    return PipelineModel([_replacing(fill), *encoder.stages(), forest])


def _replacing(columns: dict[str, str]) -> SQLTransformer:
    named = ", ".join(f"{expression} AS {c}" for c, expression in columns.items())
    return SQLTransformer(statement=f"SELECT * EXCEPT ({', '.join(columns)}), {named} FROM __THIS__")


# ---------------------------------------------------------------- queries


def pca_explained_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variance share of the leading components, for five and for two components.

    One fit of five components serves both, since the two leading components of
    a five-component fit are the two-component answer.
    """
    _, model = fit_wide_pca(spark, data_dir, 5)
    shares = model.explained_variance()
    rows = [(k, i + 1, float(shares[i])) for k in (5, 2) for i in range(min(k, len(shares)))]
    return spark.createDataFrame(rows, "k int, component int, variance_share double")


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uncentred projection of each wide vector onto the first two components."""
    return pca_rows(spark, data_dir).select("listing_id", "price", "pc1", "pc2")


def linear_price_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinary least squares with intercept on the training rows' compact features."""
    with compact_model_frames(spark, data_dir) as frames:
        model = models.linear_regression().fit(frames.train)
    rows = models.coefficient_table(model, frames.encoder.slot_names())
    schema = T.StructType(
        [T.StructField("slot", T.IntegerType()), T.StructField("term", T.StringType()), T.StructField("coefficient", T.DoubleType())]
    )
    return spark.createDataFrame(rows, schema)


def linear_price_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out scores of the least-squares model with signed percent errors."""
    return _predictions(models.linear_regression(), compact_model_frames(spark, data_dir, dealt=False))


def pca_linear_price_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares on the two principal components, scored on held-out rows."""
    return _predictions(models.linear_regression(), pca_model_frames(spark, data_dir))


def pca_vs_full_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out RMSE of least squares with and without the PCA reduction."""
    full = linear_price_predictions(spark, data_dir).withColumn("variant", F.lit("full"))
    reduced = pca_linear_price_predictions(spark, data_dir).withColumn("variant", F.lit("pca"))
    both = full.unionByName(reduced)
    metrics = evaluate.regression_metrics(both, group=["variant"])
    return metrics.select("variant", F.col("n").alias("n_test"), F.col("rmse").alias("test_rmse"))


def tree_price_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """A depth-5 regression tree (at most 32 thresholds per feature), held-out scores."""
    return _predictions(models.decision_tree(), compact_model_frames(spark, data_dir))


def forest_price_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 20-tree random forest of depth-5 trees, held-out scores."""
    return _predictions(models.random_forest(), compact_model_frames(spark, data_dir))


def boosted_tree_price_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty rounds of depth-5 boosted trees with step 0.1, held-out scores."""
    return _predictions(models.boosted_trees(), compact_model_frames(spark, data_dir))


def price_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """A price estimate for each held-out listing, and a range that should hold its asking
    price nine times in ten."""
    work_dir(spark)
    with compact_model_frames(spark, data_dir) as frames:
        found = ranges.value_ranges(frames.train, frames.test)
        return found.select("listing_id", "price", "prediction", "low", "high").checkpoint()


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which compact slots drive the 20-tree forest's price estimates: Spark's
    impurity-based importance per slot (summing to 1), with the slot's name."""
    with compact_model_frames(spark, data_dir) as frames:
        model = models.random_forest().fit(frames.train)
    weights = model.featureImportances.toArray()
    rows = [(i, name, float(w)) for i, (name, w) in enumerate(zip(frames.encoder.slot_names(), weights))]
    return spark.createDataFrame(rows, "slot int, term string, importance double")


def price_band_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression for 'price at or above the training median'."""
    with compact_model_frames(spark, data_dir) as frames:
        median = frames.train.agg(F.percentile(F.col("price"), F.lit(0.5)).alias("m")).collect()[0]["m"]
        band = (F.col("price") >= F.lit(float(median))).cast("int")
        fitted = models.logistic_regression().fit(frames.train.withColumn("band", band))
        scored = models.positive_probability(fitted.transform(frames.test.withColumn("band", band)))
        work_dir(spark)
        return scored.select(
            "listing_id",
            "price",
            "band",
            F.col("probability").cast("double").alias("probability"),
            (F.col("probability") > F.lit(0.5)).cast("int").alias("predicted"),
        ).checkpoint()


def engine_size_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out error of the price forest without and with the engine size.

    Both forests learn from and are scored on the same rows, those with a known engine
    size, which joins the compact features as a one-hot category.
    """
    encoded, _ = compact_rows(spark, data_dir)
    known = F.col("price").isNotNull() & F.col("engineSize").isNotNull() & ~F.isnan("engineSize")
    rows = encoded.where(known).select("listing_id", "price", "engineSize", F.col("features").alias("compact"))
    sized = features.fit_encoder(rows, ["compact"], ["engineSize"], features="with_engine_size").transform(rows)
    reports = []
    with split_frames(sized.select("listing_id", "price", "compact", "with_engine_size"), dealt=False) as frames:
        for name in ("compact", "with_engine_size"):
            scored = models.score(binned_forests.fit(frames.train, models.random_forest(features=name)), frames.test)
            found = evaluate.regression_metrics(scored).first()  # no row if there are no test rows
            reports.append((name, *((found["n"], found["rmse"], found["mae"], found["r2"]) if found else (0, None, None, None))))
    return spark.createDataFrame(reports, "feature_set string, n_test long, test_rmse double, test_mae double, test_r2 double")
