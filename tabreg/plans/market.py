"""The used-car market over time: comparable cars, depreciation, a replayed model, load growth."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.functions.columns import percent_error
from tabreg.operators.backtest import backtest
from tabreg.operators.comparables import array_median, nearest_values, plain_text
from tabreg.operators.load_profiles import running_profiles, store_months
from tabreg.operators.trends import plane_fits
from tabreg.plans.listings import DROP_INCOMPLETE_ROWS_SQL, STUDY_COLUMNS, drop_incomplete_rows, typed_listings
from tabreg.session import scratch_path


def comparable_car_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median asking price of the five cars nearest in mileage among those of the same
    model, year, fuel and gearbox, next to each car's own price."""
    alike = ["model", "fuelType", "transmission"]
    cars = drop_incomplete_rows(spark, data_dir).select("listing_id", "price", "year", "mileage", *[plain_text(c).alias(c) for c in alike])
    valued = nearest_values(cars.dropDuplicates(["listing_id"]), "listing_id", [*alike, "year"], "mileage", "price")
    valued = valued.select("listing_id", "price", F.size("comparables").alias("n_comparables"), array_median(F.col("comparables")).alias("comparable_price"))
    return valued.withColumn("per_error", percent_error("comparable_price", "price"))


def depreciation_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a registration year and a mile are worth for each car model."""
    rows = drop_incomplete_rows(spark, data_dir).where("price IS NOT NULL").withColumn("model", F.trim("model"))
    fits = plane_fits(rows, "model", "price", "year", "mileage")
    return fits.withColumnsRenamed({"x_slope": "price_per_year", "z_slope": "price_per_mile"})


def price_backtest_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each load month's listings valued by a least-squares model of all earlier months."""
    levels = ["fuelType", "transmission"]
    rows = drop_incomplete_rows(spark, data_dir).dropna(subset=["price", *levels])
    rows = rows.select(F.trunc(F.to_date("loaded_at"), "MM").alias("loaded_month"), "price", "year", "mileage", *levels)
    return backtest(rows, "loaded_month", "price", ["year", "mileage"], levels)


def profile_by_load_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of all listings loaded by the end of each month, from stored summaries.

    The history is summarised first and the latest month then added, as a monthly job
    would: that step reads the new month's rows only.
    """
    typed = typed_listings(spark, data_dir)
    latest: dt.date | None = typed.agg(F.trunc(F.to_date(F.max("loaded_at")), "MM")).first()[0]
    store = scratch_path(spark, "load-months")
    store_months(typed, store, "loaded_at", STUDY_COLUMNS, until=latest)
    store_months(typed, store, "loaded_at", STUDY_COLUMNS, since=latest)
    schema = "column_name string, n_values long, missing long, n long, mean double, squares double, min_value double, max_value double, quantiles binary, distinct binary, month date"
    return running_profiles(spark.read.schema(schema).parquet(store)).withColumnRenamed("month", "loaded_month")


# ---------------------------------------------------------------- SQL statements of the results

_PLAIN = "nullif(trim(translate({0}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ' '), '') AS {0}"

COMPARABLE_CAR_PRICES_SQL = f"""
WITH cars AS (
  SELECT DISTINCT listing_id, price, year, mileage, {", ".join(_PLAIN.format(c) for c in ("model", "fuelType", "transmission"))}
  FROM ({DROP_INCOMPLETE_ROWS_SQL})
),
ranked AS (
  SELECT a.listing_id, b.price, row_number() OVER (PARTITION BY a.listing_id ORDER BY abs(a.mileage - b.mileage), b.listing_id) AS place
  FROM cars a JOIN cars b USING (model, year, fuelType, transmission)
  WHERE a.listing_id <> b.listing_id AND b.price IS NOT NULL
),
valued AS (SELECT listing_id, count(*) AS n, median(price) AS comparable_price FROM ranked WHERE place <= 5 GROUP BY 1)
SELECT listing_id, c.price, coalesce(n, 0) AS n_comparables, comparable_price,
       CASE WHEN c.price <> 0 THEN 100 * (comparable_price - c.price) / c.price END AS per_error
FROM cars c LEFT JOIN valued USING (listing_id)
"""

DEPRECIATION_BY_MODEL_SQL = f"""
WITH sums AS (
  SELECT trim(model, ' ') AS model, count(*)::HUGEINT AS n, sum(year)::HUGEINT AS x, sum(mileage)::HUGEINT AS z, sum(price)::HUGEINT AS y,
         sum(year::HUGEINT * year) AS xx, sum(mileage::HUGEINT * mileage) AS zz, sum(price::HUGEINT * price) AS yy,
         sum(year::HUGEINT * mileage) AS xz, sum(year::HUGEINT * price) AS xy, sum(mileage::HUGEINT * price) AS zy
  FROM ({DROP_INCOMPLETE_ROWS_SQL}) WHERE price IS NOT NULL GROUP BY 1
),
moments AS (
  SELECT model, n, n * xx - x * x AS xx, n * zz - z * z AS zz, n * yy - y * y AS yy, n * xz - x * z AS xz, n * xy - x * y AS xy, n * zy - z * y AS zy
  FROM sums
),
fits AS (
  SELECT *, (zz::DOUBLE * xy - xz::DOUBLE * zy) / nullif(xx * zz - xz * xz, 0) AS price_per_year,
         (xx::DOUBLE * zy - xz::DOUBLE * xy) / nullif(xx * zz - xz * xz, 0) AS price_per_mile
  FROM moments
)
SELECT model, n::BIGINT AS n, price_per_year, price_per_mile, (price_per_year * xy + price_per_mile * zy) / nullif(yy, 0) AS r2 FROM fits
"""
