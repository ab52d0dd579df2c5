"""Laws of the model jobs on the smallest tables: predictions, grids and studies."""

import math

import pytest
from pyspark.sql import functions as F

from tabreg.plans import models, studies
from tabreg.plans.features import compact_rows
from tabreg.plans.models import compact_model_frames


@pytest.fixture(scope="module")
def small(sf001):
    return sf001


@pytest.fixture(scope="module")
def training_stats(spark, small):
    train = compact_model_frames(spark, small).train
    row = train.agg(F.min("price"), F.max("price"), F.avg("price"), F.stddev_samp("price")).collect()[0]
    return {"lo": row[0], "hi": row[1], "mean": row[2], "sd": row[3]}


def rmse(rows, prediction=None):
    errs = [((prediction if prediction is not None else r["prediction"]) - r["price"]) ** 2 for r in rows]
    return math.sqrt(sum(errs) / len(errs))


def test_linear_coefficients_name_every_slot(spark, small):
    coef = models.linear_price_coefficients(spark, small).orderBy("slot").collect()
    _, encoder = compact_rows(spark, small)
    assert [r["slot"] for r in coef] == list(range(-1, encoder.size))
    assert coef[0]["term"] == "intercept" and coef[1]["term"] == "year" and coef[2]["term"] == "mileage"
    assert all(r["term"].startswith(("fuelType=", "transmission=")) for r in coef[3:])


@pytest.mark.parametrize("job", ["linear_price_predictions", "tree_price_predictions", "forest_price_predictions", "boosted_tree_price_predictions"])
def test_predictions_beat_the_mean(spark, small, training_stats, job):
    rows = getattr(models, job)(spark, small).collect()
    assert rows and rmse(rows) < rmse(rows, training_stats["mean"])
    for r in rows:
        if r["price"] == 0:
            assert r["per_error"] is None
        else:
            assert r["per_error"] == pytest.approx(100 * (r["prediction"] - r["price"]) / r["price"])
    if job in ("tree_price_predictions", "forest_price_predictions"):
        assert all(training_stats["lo"] <= r["prediction"] <= training_stats["hi"] for r in rows)
    if job == "tree_price_predictions":
        assert len({r["prediction"] for r in rows}) <= 32


def test_price_band_classifier_beats_majority(spark, small):
    rows = models.price_band_classifier(spark, small).collect()
    accuracy = sum(r["predicted"] == r["band"] for r in rows) / len(rows)
    majority = max(sum(r["band"] for r in rows), sum(1 - r["band"] for r in rows)) / len(rows)
    assert accuracy > majority
    assert all(0.0 <= r["probability"] <= 1.0 and r["predicted"] == int(r["probability"] > 0.5) for r in rows)


def test_linear_grid_laws(spark, small, training_stats):
    rows = studies.linear_grid_cv_results(spark, small).collect()
    assert len(rows) == 18 and sum(r["is_best"] for r in rows) == 1
    best = min(rows, key=lambda r: r["cv_rmse"])
    assert best["is_best"]
    for r in rows:
        assert 0 < r["cv_rmse"] < float("inf")
        if r["fit_intercept"]:
            assert r["cv_rmse"] < training_stats["sd"]
    for fi in (True, False):
        for en in (0.5, 0.7, 1.0):
            vals = [r["cv_rmse"] for r in rows if r["fit_intercept"] == fi and r["elastic_net"] == en]
            assert max(vals) <= 1.01 * min(vals)


def test_holdout_search_laws(spark, small, training_stats):
    rows = studies.holdout_search_linear(spark, small).collect()
    assert len(rows) == 18 and sum(r["is_best"] for r in rows) == 1
    assert all(r["validation_rmse"] < training_stats["sd"] for r in rows if r["fit_intercept"])


def test_leaderboard_laws(spark, small, training_stats):
    rows = studies.price_model_leaderboard(spark, small).collect()
    assert sorted(r["model"] for r in rows) == ["forest", "linear", "tree"]
    assert [r["place"] for r in sorted(rows, key=lambda r: (r["test_rmse"], r["model"]))] == [1, 2, 3]
    assert len({r["n_test"] for r in rows}) == 1
    for r in rows:
        assert r["test_mse"] == pytest.approx(r["test_rmse"] ** 2)
        assert r["test_r2"] <= 1 and r["cv_rmse"] > 0
        assert r["min_ape"] <= r["mape"] <= r["max_ape"]


def test_pca_comparison_has_both_variants(spark, small):
    rows = {r["variant"]: r for r in models.pca_vs_full_comparison(spark, small).collect()}
    assert set(rows) == {"full", "pca"}
    assert rows["full"]["n_test"] == rows["pca"]["n_test"]


def test_explained_variance_rows(spark, small):
    rows = models.pca_explained_variance(spark, small).collect()
    by_k = {(r["k"], r["component"]): r["variance_share"] for r in rows}
    assert sorted(by_k) == [(2, 1), (2, 2), (5, 1), (5, 2), (5, 3), (5, 4), (5, 5)]
    assert by_k[(2, 1)] == by_k[(5, 1)] and by_k[(5, 1)] > 0.99
    shares = [by_k[(5, i)] for i in range(1, 6)]
    assert shares == sorted(shares, reverse=True) and sum(shares) <= 1 + 1e-12
