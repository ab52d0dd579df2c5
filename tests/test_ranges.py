"""Price ranges: their width follows the spread of like rows, and they hold as often as stated."""

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from tabreg.operators import ranges
from tabreg.plans import models


def test_ranges_follow_the_spread_of_like_rows(spark):
    rng = np.random.default_rng(5)
    rows = [(i, float(rng.normal(1000 * (i % 2), 10 + 90 * (i % 2))), Vectors.dense([i % 2, 1.0])) for i in range(8000)]
    df = spark.createDataFrame(rows, ["id", "price", "features"])
    got = ranges.value_ranges(df.where("id < 4000"), df.where("id >= 4000")).collect()
    assert len(got) == 4000
    for kind, spread in ((0, 10), (1, 100)):
        same = [r for r in got if r["id"] % 2 == kind]
        assert len({(r["prediction"], r["low"], r["high"]) for r in same}) == 1
        assert same[0]["high"] - same[0]["low"] == pytest.approx(2 * 1.645 * spread, rel=0.1)
        assert np.mean([r["low"] <= r["price"] <= r["high"] for r in same]) == pytest.approx(0.9, abs=0.03)


@pytest.mark.parametrize("which", ["sf001", "sf01", "odd_dir"])
def test_price_ranges_hold_nine_times_in_ten(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = models.price_ranges(spark, data_dir)
    rows = got.toPandas()
    with models.compact_model_frames(spark, data_dir) as frames:
        low, high, mean = frames.train.agg(F.percentile("price", 0.05), F.percentile("price", 0.95), F.avg("price")).first()
        assert len(rows) == frames.test.count()
    assert not rows.isna().any().any()
    assert ((rows.low <= rows.prediction) & (rows.prediction <= rows.high)).all()
    assert (rows.high - rows.low).mean() < high - low
    assert ((rows.prediction - rows.price) ** 2).mean() < ((mean - rows.price) ** 2).mean()
    if len(rows) >= 500:
        assert 0.85 <= ((rows.low <= rows.price) & (rows.price <= rows.high)).mean() <= 0.95
