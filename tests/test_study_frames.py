"""Encoding with few levels, counted filling, shared model frames and whole studies."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tabreg.operators import clean, models
from tabreg.plans import exploration, features, listings, studies
from tabreg.plans import models as model_jobs
from tabreg.sources.tables import scan_table

RAW = (
    "listing_id long, model string, year string, price int, Transmission string, mileage int, "
    "fuelType string, engineSize float, listed_at timestamp, loaded_at timestamp"
)


def folder(spark, path, rows):
    """A data folder with made-up listings: (id, year, price, gearbox, mileage, fuel)."""
    now = dt.datetime(2024, 1, 1)
    full = [(i, "Kesh", year, price, gearbox, mileage, fuel, 1.0, now, now) for i, year, price, gearbox, mileage, fuel in rows]
    spark.createDataFrame(full, RAW).write.parquet(f"{path}/car_listings.parquet")
    return str(path)


@pytest.mark.parametrize(
    "rows, width, levels",
    [
        ([(1, "2015", 10, "Manual", 5, "Diesel"), (2, "2016", 20, "Manual", 6, "Petrol")], 3, 2 + 1 + 2 + 2),
        ([(1, "2015", 10, "Manual", 5, "Diesel"), (2, "2015", 20, "Other", 5, "Diesel")], 3, 1 + 2 + 1 + 1),
        ([(1, "2015", 10, "Manual", 5, "Diesel")], 2, 4),
        ([], 0, 0),
    ],
)
def test_encoding_with_one_level_or_none(spark, tmp_path, rows, width, levels):
    data = folder(spark, tmp_path, rows)
    assert features.category_indexes(spark, data).count() == levels
    assert all(len(r["features"]) == width for r in features.compact_feature_vectors(spark, data).collect())
    hot = features.one_hot_vectors(spark, data).collect()
    assert len(hot) == len(rows) and all(len(r["fuel_vec"]) + len(r["transmission_vec"]) == width - 2 for r in hot)
    assert features.wide_feature_vectors(spark, data).count() == len(rows)


def test_fill_counts_missing_values_before_and_after(spark, tmp_path):
    data = folder(spark, tmp_path, [(1, "", 10, "Manual", 5, "Diesel"), (2, "2016", None, None, None, "")])
    filled, gaps = listings.counted_fill(listings.typed_listings(spark, data))
    assert {r["listing_id"]: (r["year"], r["mileage"]) for r in filled.collect()} == {1: (2016, 5), 2: (2016, 5)}
    none = dict.fromkeys(listings.STUDY_COLUMNS, 0)
    assert gaps.before == none | {"year": 1, "price": 1, "transmission": 1, "mileage": 1, "fuelType": 1}
    assert gaps.after == none | {"price": 1, "transmission": 1, "fuelType": 1}
    assert listings.listing_gap_fill(spark, data).columns == listings.TYPED_COLUMNS


@pytest.fixture
def small_grids(monkeypatch):
    """Two points per grid, so that a test runs every search."""
    monkeypatch.setattr(
        studies,
        "FAMILIES",
        {
            "linear": (models.linear_regression, [("regParam", [0.0, 1e6])]),
            "pca_linear": (models.linear_regression, [("regParam", [0.0, 1e6])]),
            "forest": (models.random_forest, [("maxDepth", [1, 4])]),
            "tree": (models.decision_tree, [("maxDepth", [1, 4])]),
        },
    )


def persisted(spark):
    return spark.sparkContext._jsc.getPersistentRDDs().size()


def test_forest_does_not_follow_the_layout_of_its_input(spark, sf001):
    encoded, _ = features.compact_rows(spark, sf001)
    rows = encoded.where("price is not null").select("listing_id", "price", "features")
    found = []
    for parts in (2, 7):
        with model_jobs.split_frames(rows.repartition(parts)) as frames:
            model = models.random_forest().fit(frames.train)
        found.append({r["listing_id"]: r["prediction"] for r in models.score(model, frames.test).collect()})
    assert found[0] == pytest.approx(found[1])


def test_pca_jobs_agree(spark, sf001):
    projected = {r["listing_id"]: r for r in model_jobs.pca_projection(spark, sf001).collect()}
    scored = model_jobs.pca_linear_price_predictions(spark, sf001).collect()
    assert scored and all(r["listing_id"] in projected for r in scored)
    importance = model_jobs.forest_feature_importance(spark, sf001).collect()
    assert sum(r["importance"] for r in importance) == pytest.approx(1.0)
    assert {r["term"] for r in importance} >= {"year", "mileage"}


def test_exploration_report_matches_the_single_jobs(spark, sf001):
    report = exploration.listing_exploration(spark, sf001)
    fuel = [r["n"] for r in exploration.fuel_type_counts(spark, sf001).collect()]
    assert sorted(r["n"] for r in report.where(F.col("section").contains("fuel")).collect()) == sorted(fuel)
    assert report.select("section").distinct().count() >= 5
    assert exploration.listing_preview(spark, sf001).count() == 5


def test_small_table_helpers(spark):
    df = spark.createDataFrame([("1", float("nan"), "x"), ("b", float("nan"), "y")], "a string, b double, c string")
    assert [r["a"] for r in clean.cast_columns(df, {"a": "int"}).collect()] == [1, None]
    assert clean.select_columns(df, ["c"]).columns == ["c"]
    assert clean.drop_constant(df).columns == ["a", "c"]
    df.createOrReplaceTempView("scanned")
    assert scan_table(spark, "scanned").count() == 2


def test_partitions_grow_slower_than_rows():
    sizes = [model_jobs.model_partitions(10**n) for n in range(12)]
    assert sizes[0] == 1 and sizes == sorted(sizes)
    assert 10**11 / sizes[11] < 10**7  # rows of one task at a hundred billion rows
