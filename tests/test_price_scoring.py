"""The saved price pipeline: batch and stream agree, whatever the order and the stops."""

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tabreg.operators import models
from tabreg.plans import models as model_jobs
from tabreg.plans.listings import type_listings
from tabreg.sources.tables import read_table
from tabreg.streaming import jobs

PAST = "loaded_at < timestamp_ntz '2025-06-01'"


@pytest.fixture(scope="module")
def saved(spark, sf001, tmp_path_factory):
    raw = read_table(spark, sf001, "car_listings")
    # Made-up levels: an empty one to learn, and two that only new listings have.
    raw = raw.withColumn("fuelType", F.when(F.col("listing_id") % 97 == 0, "").otherwise(F.col("fuelType")))
    past, new = raw.where(PAST), raw.where(f"not {PAST}")
    new = new.withColumn("Transmission", F.when(F.col("listing_id") % 13 == 0, "Chain").otherwise(F.col("Transmission")))
    new = new.withColumn("mileage", F.when(F.col("listing_id") % 5 == 0, F.col("mileage")))
    path = str(tmp_path_factory.mktemp("model") / "price")
    model_jobs.fit_price_pipeline(type_listings(past)).save(path)
    return past, new, path


def rows_of(df):
    return sorted(tuple(r) for r in df.select("listing_id", F.coalesce("price", F.lit(-1)), F.round("prediction", 6), F.coalesce(F.round("per_error", 6), F.lit(-1.0))).collect())


def test_scores_do_not_follow_arrival_order_or_restarts(spark, saved, tmp_path):
    _, new, path = saved
    want = rows_of(models.score(PipelineModel.load(path), type_listings(new)))
    for name, order in (("forth", [0, 1, 2]), ("back", [2, 1, 0])):
        source, table, checkpoint = (str(tmp_path / name / part) for part in ("in", "out", "progress"))
        for k in order:
            new.where(F.pmod(F.xxhash64("listing_id"), F.lit(3)) == k).repartition(2).write.mode("append").parquet(source)
            for _ in range(2):  # the second run finds nothing new
                jobs.value_listings(spark, source, path, table, checkpoint, max_files=1)
        assert rows_of(jobs.read_values(spark, table)) == want


def test_model_keeps_what_it_learned(spark, saved):
    past, new, path = saved
    typed, later = type_listings(past), type_listings(new)
    scored = models.score(PipelineModel.load(path), later, keep=("listing_id", "fuelType", "transmission", "year", "mileage")).persist()
    levels = {c: {r[0] for r in typed.where("fuelType is not null").select(c).distinct().collect()} - {None} for c in ("fuelType", "transmission")}
    known = later.where(F.col("fuelType").isin(list(levels["fuelType"])) & F.col("transmission").isin(list(levels["transmission"])))
    assert 0 < scored.count() == known.count() < later.count() and "" in levels["fuelType"]
    means = typed.agg(F.avg("year").cast("int"), F.avg("mileage").cast("int")).first()
    assert scored.where(F.col("mileage") == means[1]).count() > scored.count() / 2  # most gaps were made above
    low, high = typed.agg(F.min("price"), F.max("price")).first()
    assert scored.where(~F.col("prediction").between(low, high) | F.col("prediction").isNull()).count() == 0
    alike = scored.groupBy("fuelType", "transmission", "year", "mileage").agg((F.max("prediction") - F.min("prediction")).alias("gap"))
    assert alike.agg(F.max("gap")).first()[0] < 1e-6
    mean = typed.agg(F.avg("price")).first()[0]
    errors = scored.agg(F.avg(F.pow(F.col("prediction") - F.col("price"), 2)), F.avg(F.pow(F.lit(mean) - F.col("price"), 2))).first()
    assert errors[0] < errors[1]


def test_engine_size_gain_scores_the_same_rows_twice(spark, sf001):
    rows = {r["feature_set"]: r for r in model_jobs.engine_size_gain(spark, sf001).collect()}
    assert set(rows) == {"compact", "with_engine_size"} and len({r["n_test"] for r in rows.values()}) == 1
    assert all(0 < r["test_mae"] <= r["test_rmse"] and 0 < r["test_r2"] <= 1 for r in rows.values())
    assert rows["compact"]["test_rmse"] != rows["with_engine_size"]["test_rmse"]
