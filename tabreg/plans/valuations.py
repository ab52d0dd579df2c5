"""Monitoring of deployed price models from the valuations they issued."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabreg.operators import evaluate
from tabreg.plans.listings import LISTING_LOAD_TYPED_SQL, typed_listings
from tabreg.sources.tables import read_table

GROUP = ["model_version"]
SEGMENTS = ["fuelType", "transmission", "year"]


def valuations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The issued valuations of ``data_dir``."""
    return read_table(spark, data_dir, "valuations")


def valuation_regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE, MSE, MAE and R^2 of every model version over its usable valuations."""
    scored = evaluate.usable_scores(valuations(spark, data_dir))
    return evaluate.regression_metrics(scored, group=GROUP)


def valuation_percent_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed percent error of every valuation against the asking price."""
    df = valuations(spark, data_dir).select("valuation_id", "listing_id", "model_version", "price", "prediction")
    return evaluate.with_percent_error(df)


def valuation_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAPE, min and max absolute percent error per model version."""
    return evaluate.error_summary(valuation_percent_error(spark, data_dir), group=GROUP)


def percent_error_histogram(spark: SparkSession, data_dir: str, width: float = 5.0) -> DataFrame:
    """Valuations per five-point band of absolute percent error, per model version."""
    return evaluate.error_histogram(valuation_percent_error(spark, data_dir), width, group=GROUP)


def valuation_metrics_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly RMSE and MAE per model version, to watch quality drift."""
    scored = evaluate.usable_scores(valuations(spark, data_dir))
    return evaluate.monthly_metrics(scored, "valued_at", group=GROUP)


def valuation_errors_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of every model version per fuel type, gearbox and registration year."""
    scored = evaluate.usable_scores(valuations(spark, data_dir)).select("listing_id", "model_version", "price", "prediction")
    # Copies of a listing are equal, so any of them describes the car.
    cars = typed_listings(spark, data_dir).select("listing_id", *SEGMENTS).dropDuplicates(["listing_id"])
    return evaluate.segment_errors(scored.join(cars, "listing_id", "left"), SEGMENTS, group=GROUP)


def model_version_duels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every two model versions compared on the listings that both valued."""
    scored = evaluate.usable_scores(valuations(spark, data_dir))
    return evaluate.duels(scored, "listing_id", "model_version", latest=["valued_at", "valuation_id"])


# ---------------------------------------------------------------- SQL statements of the results

_USABLE = "price IS NOT NULL AND prediction IS NOT NULL AND NOT isnan(prediction)"

VALUATION_REGRESSION_METRICS_SQL = f"""
SELECT model_version, count(*) AS n,
       avg(pow(prediction - price, 2)) AS mse,
       sqrt(avg(pow(prediction - price, 2))) AS rmse,
       avg(abs(prediction - price)) AS mae,
       CASE WHEN var_pop(price) * count(*) > 0
            THEN 1 - sum(pow(prediction - price, 2)) / (var_pop(price) * count(*)) END AS r2
FROM valuations WHERE {_USABLE}
GROUP BY model_version
"""

_PER_ERROR = """
SELECT valuation_id, listing_id, model_version, price, prediction,
       CASE WHEN price IS NULL OR price = 0 OR prediction IS NULL THEN NULL
            ELSE (prediction - price) / price * 100 END AS per_error
FROM valuations
"""

VALUATION_PERCENT_ERROR_SQL = _PER_ERROR

VALUATION_ERROR_SUMMARY_SQL = f"""
WITH e AS ({_PER_ERROR})
SELECT model_version, count(*) AS n, avg(abs(per_error)) AS mape,
       min(abs(per_error)) AS min_ape, max(abs(per_error)) AS max_ape
FROM e WHERE per_error IS NOT NULL AND NOT isnan(per_error)
GROUP BY model_version
"""

PERCENT_ERROR_HISTOGRAM_SQL = f"""
WITH e AS ({_PER_ERROR})
SELECT model_version, CAST(floor(abs(per_error) / 5) * 5 AS DOUBLE) AS bin_start, count(*) AS n
FROM e WHERE per_error IS NOT NULL AND NOT isnan(per_error)
GROUP BY 1, 2
"""

VALUATION_METRICS_BY_MONTH_SQL = f"""
SELECT model_version, CAST(date_trunc('month', valued_at) AS DATE) AS valued_month, count(*) AS n,
       sqrt(avg(pow(prediction - price, 2))) AS rmse, avg(abs(prediction - price)) AS mae
FROM valuations WHERE {_USABLE}
GROUP BY 1, 2
"""

VALUATION_ERRORS_BY_SEGMENT_SQL = f"""
WITH cars AS (SELECT DISTINCT listing_id, fuelType, transmission, year FROM ({LISTING_LOAD_TYPED_SQL})),
scored AS (
  SELECT v.model_version, v.price, v.prediction, c.fuelType, c.transmission, CAST(c.year AS VARCHAR) AS year
  FROM valuations v LEFT JOIN cars c USING (listing_id)
  WHERE v.price IS NOT NULL AND v.prediction IS NOT NULL AND NOT isnan(v.prediction)
),
segments AS (
  SELECT *, 'fuelType' AS segment_column, fuelType AS segment_value FROM scored
  UNION ALL SELECT *, 'transmission', transmission FROM scored
  UNION ALL SELECT *, 'year', year FROM scored
)
SELECT model_version, segment_column, segment_value, count(*) AS n,
       sqrt(avg(pow(prediction - price, 2))) AS rmse, avg(abs(prediction - price)) AS mae,
       avg(CASE WHEN price <> 0 THEN abs((prediction - price) / price * 100) END) AS mape
FROM segments GROUP BY ALL
"""

MODEL_VERSION_DUELS_SQL = f"""
WITH last AS (
  SELECT listing_id, model_version, abs(prediction - price) AS error FROM valuations WHERE {_USABLE}
  QUALIFY row_number() OVER (PARTITION BY listing_id, model_version ORDER BY valued_at DESC, valuation_id DESC) = 1
)
SELECT a.model_version AS version_a, b.model_version AS version_b, count(*) AS n,
       count(*) FILTER (a.error < b.error) AS a_closer, count(*) FILTER (b.error < a.error) AS b_closer,
       avg(a.error) AS mae_a, avg(b.error) AS mae_b, sqrt(avg(a.error * a.error)) AS rmse_a, sqrt(avg(b.error * b.error)) AS rmse_b
FROM last a JOIN last b ON a.listing_id = b.listing_id AND a.model_version < b.model_version
GROUP BY ALL
"""
