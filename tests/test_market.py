"""Trends, comparable cars, the replayed model and load profiles against plain Python."""

import datetime as dt
import random
import shutil
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabreg.operators.backtest import backtest
from tabreg.operators.comparables import nearest_values
from tabreg.operators.load_profiles import running_profiles, store_months, summarise_months
from tabreg.operators.profile import profile_columns
from tabreg.operators.trends import plane_fits
from tabreg.plans import listings, market
from tests.helpers import values_close


def test_planes_are_fitted_only_where_one_is_best(spark):
    rng = random.Random(1)
    groups = {
        "line": [(2000 + i, 10 * i, rng.randrange(99)) for i in range(6)],
        "bent": [(2000 + i, 10 * i + (i == 3), rng.randrange(99)) for i in range(6)],
        "one year": [(2000, i, i) for i in range(5)],
        "flat": [(2000 + i % 3, i * i, 7) for i in range(9)],
        None: [(rng.randrange(1990, 2020), rng.randrange(10**6), rng.randrange(10**5)) for _ in range(300)],
    }
    rows = [(g, *r) for g, points in groups.items() for r in points]
    got = {r["g"]: r for r in plane_fits(spark.createDataFrame(rows, "g string, x int, z int, y int"), "g", "y", "x", "z").collect()}
    assert {g: r["n"] for g, r in got.items()} == {g: len(p) for g, p in groups.items()}
    assert got["line"]["x_slope"] is None and got["one year"]["r2"] is None
    assert got["flat"]["r2"] is None and got["flat"]["x_slope"] == 0
    for g in ("bent", None):
        x, z, y = np.array(groups[g], dtype=float).T
        slopes = np.linalg.lstsq(np.column_stack([x - x.mean(), z - z.mean()]), y - y.mean(), rcond=None)[0]
        assert [got[g]["x_slope"], got[g]["z_slope"]] == pytest.approx(slopes, rel=1e-6)


def test_nearest_values_with_ties_and_gaps(spark):
    rng = random.Random(2)
    rows = [(i, rng.choice(["a", "a", "b", None]), rng.randrange(40), rng.choice([None, 1, 2, 3]) and i) for i in range(400)]
    rows += [(1000 + i, "sparse", 10 * i, None if i % 3 else i) for i in range(40)]
    df = spark.createDataFrame(rows, "id long, model string, at int, value int")
    got = {r["id"]: r["comparables"] for r in nearest_values(df, "id", ["model"], "at", "value", k=3).collect()}
    for i, model, at, _ in rows:
        others = [(abs(at - r[2]), r[0], r[3]) for r in rows if r[0] != i and r[1] == model and model is not None and r[3] is not None]
        assert got[i] == [v for _, _, v in sorted(others)[:3]]
    assert len(got) == len(rows)


def test_backtest_equals_a_fit_per_month(spark):
    rng = random.Random(3)
    rows = []
    for month in range(1, 7):
        for _ in range(3 if month == 1 else 80):
            fuel = rng.choice(["", "p", "d"] + ["new"] * (month == 5))
            year, miles = rng.randrange(2005, 2020), rng.randrange(10**5)
            rows.append((dt.date(2024, month, 1), 900 * (year - 2000) - miles // 50 + 700 * (fuel == "d") + rng.randrange(2000), year, miles, fuel))
    df = spark.createDataFrame(rows, "month date, price int, year int, mileage int, fuel string")
    got = {r["month"].month: r for r in backtest(df, "month", "price", ["year", "mileage"], ["fuel"]).collect()}
    assert sorted(got) == [2, 3, 4, 5, 6]
    assert got[2]["rmse"] is None and got[2]["n_train"] == 3 and got[2]["n_test"] + got[2]["n_skipped"] == 80
    for month in range(3, 7):
        old, new = [r for r in rows if r[0].month < month], [r for r in rows if r[0].month == month]
        fuels = sorted({r[4] for r in old})

        def design(part):
            return np.array([[1, r[2] - 2000, r[3], *[r[4] == f for f in fuels[1:]]] for r in part], dtype=float)

        scored = [r for r in new if r[4] in fuels]
        fit = np.linalg.lstsq(design(old), np.array([r[1] for r in old], dtype=float), rcond=None)[0]
        errors = design(scored) @ fit - [r[1] for r in scored]
        assert (got[month]["n_train"], got[month]["n_test"], got[month]["n_skipped"]) == (len(old), len(scored), len(new) - len(scored))
        assert [got[month][c] for c in ("rmse", "mae", "mean_error")] == pytest.approx([np.sqrt((errors**2).mean()), np.abs(errors).mean(), errors.mean()], rel=1e-6, abs=1e-6)
    early = {r["month"].month: r for r in backtest(df.where("month < '2024-05-01'"), "month", "price", ["year", "mileage"], ["fuel"]).collect()}
    assert early[4]["n_test"] == got[4]["n_test"] and early[4]["rmse"] == pytest.approx(got[4]["rmse"], rel=1e-12)
    assert backtest(df.limit(0), "month", "price", ["year", "mileage"], ["fuel"]).count() == 0


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_load_profiles_end_at_the_whole_table(spark, request, which):
    data_dir = request.getfixturevalue(which)
    rows = market.profile_by_load_month(spark, data_dir).collect()
    whole = {r["column_name"]: r for r in listings.listing_profile(spark, data_dir).collect()}
    months = sorted({r["loaded_month"] for r in rows})
    assert len(rows) == len(months) * len(whole)
    typed = listings.typed_listings(spark, data_dir)
    for r in (r for r in rows if r["loaded_month"] == months[-1]):
        expected = whole[r["column_name"]]
        for c in ("n_values", "missing", "mean", "stddev", "min_value", "max_value"):
            assert values_close(r[c], expected[c], 1e-9, 0), (r["column_name"], c)
        assert r["approx_distinct"] == pytest.approx(expected["approx_distinct"], rel=0.1, abs=1)
        if r["median"] is not None:
            below, upto = typed.where(~F.isnan(F.col(r["column_name"]).cast("double"))).agg(F.avg((F.col(r["column_name"]) < r["median"]).cast("int")), F.avg((F.col(r["column_name"]) <= r["median"]).cast("int"))).first()
            assert below - 0.01 <= 0.5 <= upto + 0.01


def test_a_new_month_is_stored_without_the_old_rows(spark):
    rows = [(dt.datetime(2024, m, d), m * d if d % 5 else None, "x" * (d % 3)) for m in (1, 2, 3) for d in range(1, 29)]
    df = spark.createDataFrame(rows, "at timestamp_ntz, n int, t string")
    path = tempfile.mkdtemp(prefix="tabreg-months-")
    march = dt.date(2024, 3, 1)
    store_months(df, path, "at", ["n", "t"], until=march)
    for _ in range(2):  # a repeated load replaces its month
        store_months(df.where(F.col("at") >= F.lit(march)), path, "at", ["n", "t"], since=march)
    stored = spark.read.parquet(path)
    got = {(r["month"].month, r["column_name"]): r for r in running_profiles(stored).collect()}
    assert stored.count() == 6 == len(got)
    for month in (1, 2, 3):
        for r in profile_columns(df.where(F.month("at") <= month), ["n", "t"]).collect():
            for c in ("n_values", "missing", "mean", "stddev", "min_value", "max_value", "approx_distinct"):
                assert values_close(got[month, r["column_name"]][c], r[c], 1e-9, 0)
    assert running_profiles(summarise_months(df.limit(0), "at", ["n", "t"])).count() == 0
    shutil.rmtree(path)
