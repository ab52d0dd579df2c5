"""Price models on a small synthetic table built here: closed-form checks and laws."""

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from tabreg.operators import binned_trees, models, split, tuning


@pytest.fixture(scope="module")
def frame(spark):
    rng = np.random.default_rng(11)
    rows = []
    for i in range(600):
        a = float(rng.integers(2005, 2024))
        b = float(rng.integers(0, 120000))
        c = float(i % 3 == 0)
        price = 500.0 * (a - 2000) - 0.05 * b + 900.0 * c + float(rng.normal(0, 300))
        rows.append((i, price, Vectors.dense([a, b, c])))
    # An all-zero slot must get coefficient 0 rather than break the fit.
    rows = [(i, p, Vectors.dense(list(v) + [0.0])) for i, p, v in rows]
    return spark.createDataFrame(rows, ["listing_id", "price", "features"]).persist()


def test_least_squares_matches_numpy(frame):
    model = models.linear_regression().fit(frame)
    pdf = frame.toPandas()
    x = np.vstack([np.asarray(v.toArray()) for v in pdf["features"]])
    y = pdf["price"].to_numpy()
    design = np.column_stack([np.ones(len(y)), x[:, :3]])
    coef, *_ = np.linalg.lstsq(design, y, rcond=None)
    assert model.intercept == pytest.approx(coef[0], rel=1e-6)
    assert list(model.coefficients.toArray()[:3]) == pytest.approx(list(coef[1:]), rel=1e-6)
    assert model.coefficients[3] == 0.0
    rows = models.coefficient_table(model, ["a", "b", "c", "zero"])
    assert rows[0][:2] == (-1, "intercept") and [r[1] for r in rows[1:]] == ["a", "b", "c", "zero"]


def test_grid_order_and_ties():
    spec = [("regParam", [0.5, 0.1]), ("fitIntercept", [True, False])]
    rows = tuning.grid_rows(spec, [2.0, 1.0, 1.0, 3.0])
    assert [r[:2] for r in rows] == [(0.5, True), (0.5, False), (0.1, True), (0.1, False)]
    assert [r[-1] for r in rows] == [False, True, False, False]


def test_forests_that_differ_in_size_share_one_fit(frame):
    train = split.with_folds(frame, "listing_id", 2)
    cv = tuning.cross_validate(train, models.random_forest(maxDepth=3), [("numTrees", [5, 2]), ("maxBins", [8, 16])], folds=2)
    expected = []
    for trees, bins in [(5, 8), (5, 16), (2, 8), (2, 16)]:
        scores = []
        for k in range(2):
            forest = models.random_forest(maxDepth=3, numTrees=5, maxBins=bins).fit(train.where(F.col("fold") != k))
            held = train.where(F.col("fold") == k).toPandas()
            mean = np.mean([[t.predict(v) for v in held["features"]] for t in forest.trees[:trees]], axis=0)
            scores.append(float(np.sqrt(np.mean((mean - held["price"]) ** 2))))
        expected.append(np.mean(scores))
    assert cv.avgMetrics == pytest.approx(expected)
    assert cv.bestModel.getNumTrees == (5, 5, 2, 2)[cv.bestIndex]


@pytest.fixture(scope="module")
def coarse(spark):
    """Rows with so few distinct values that every one of them has a bin of its own."""
    rng = np.random.default_rng(5)
    rows = [(i, float(rng.integers(2005, 2024)), float(rng.integers(0, 12)) * 10_000, float(i % 3 == 0)) for i in range(900)]
    rows = [(i, 500.0 * (a - 2000) - 0.05 * b + 900.0 * c + float(rng.normal(0, 300)), Vectors.dense([a, b, c])) for i, a, b, c in rows]
    return split.with_folds(spark.createDataFrame(rows, ["listing_id", "price", "features"]), "listing_id", 3).persist()


def test_trees_grown_from_cells_equal_trees_grown_from_rows(coarse):
    spec = [("maxBins", [20, 32]), ("maxDepth", [3, 6])]
    by_rows = tuning.cross_validate(coarse, models.decision_tree(), spec, folds=3)
    by_cells = binned_trees.cross_validate(coarse, models.decision_tree(), spec, folds=3)
    assert by_cells.avgMetrics == pytest.approx(by_rows.avgMetrics)
    assert by_cells.bestIndex == by_rows.bestIndex
    expected = {r["listing_id"]: r["prediction"] for r in by_rows.bestModel.transform(coarse).collect()}
    found = {r["listing_id"]: r["prediction"] for r in by_cells.bestModel.transform(coarse).collect()}
    assert found == pytest.approx(expected)


def test_cells_do_not_grow_with_the_rows(coarse):
    cuts = {32: [binned_trees.bin_cuts(v, 32) for v in binned_trees.slot_values(coarse)]}
    once, thrice = (
        binned_trees.cell_sums(rows, cuts, models.decision_tree(), "fold").toPandas() for rows in (coarse, coarse.union(coarse).union(coarse))
    )
    assert len(once) == len(thrice) and thrice["n"].sum() == 3 * once["n"].sum() == 2700


def test_bins_hold_like_shares_of_the_rows():
    assert list(binned_trees.bin_cuts(np.array([1.0, 1.0, 2.0, 4.0]), 3)) == [1.5, 3.0]
    assert list(binned_trees.bin_cuts(np.arange(100.0), 4)) == [24.5, 49.5, 74.5]


def test_every_tree_draws_its_own_sample_with_replacement():
    counts = binned_trees.sample_counts(np.random.default_rng(1).integers(-(2**63), 2**63 - 1, 20_000), 4)
    assert counts.mean(axis=0) == pytest.approx(np.ones(4), abs=0.03) and counts.var(axis=0) == pytest.approx(np.ones(4), abs=0.05)
    assert np.abs(np.corrcoef(counts.T) - np.eye(4)).max() < 0.03


def test_tree_search_takes_few_jobs_and_reads_the_rows_twice(spark, coarse):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for pdf in batches:
            read.add(len(pdf))
            yield pdf

    plain = coarse.withColumn("a", vector_to_array("features")).drop("features").coalesce(1)
    rows = plain.mapInPandas(counted, plain.schema).withColumn("features", array_to_vector("a")).drop("a")
    spark.sparkContext.setJobGroup("tree-search", "one search")
    found = binned_trees.cross_validate(rows, models.decision_tree(), tuning.TREE_GRID, folds=3)
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("tree-search")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    # However deep the trees are: growing them level by level from Spark takes hundreds of jobs.
    assert len(found.avgMetrics) == 4 and len(jobs) < 30
    assert read.value <= 2 * coarse.count()
