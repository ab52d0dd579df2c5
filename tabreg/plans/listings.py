"""Loading, typing, profiling and cleaning the landed listing table."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.functions.columns import is_missing, parse_year_text
from tabreg.operators import clean, profile
from tabreg.sources.tables import read_table

logger = logging.getLogger(__name__)

# The columns the study profiles and models, in table order.
STUDY_COLUMNS = ["model", "year", "price", "transmission", "mileage", "fuelType", "engineSize"]
TYPED_COLUMNS = ["listing_id", *STUDY_COLUMNS, "listed_at", "loaded_at"]
FILL_COLUMNS = ["year", "mileage"]
INTEGER_COLUMNS = ["year", "price", "mileage"]


def type_listings(raw: DataFrame) -> DataFrame:
    """Give the landed listings the study's types.

    ``year`` arrives as text and becomes the integer part of a decimal number
    (NULL for anything else); ``Transmission`` is renamed ``transmission``. Every
    other column is copied unchanged, repeated rows included.
    """
    return raw.select(
        "listing_id",
        "model",
        parse_year_text("year").alias("year"),
        "price",
        F.col("Transmission").cast("string").alias("transmission"),
        "mileage",
        "fuelType",
        "engineSize",
        "listed_at",
        "loaded_at",
    )


def typed_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed listing table of ``data_dir`` with the study's types."""
    return type_listings(read_table(spark, data_dir, "car_listings"))


def fill_listings(typed: DataFrame) -> DataFrame:
    """Fill NULL year and mileage with their means, truncated to integers."""
    return clean.fill_mean(typed, FILL_COLUMNS)


@dataclass(frozen=True)
class GapReport:
    """Missing values per study column before and after a fill."""

    before: dict[str, int]
    after: dict[str, int]

    def log(self) -> None:
        logger.info("missing values before filling: %s; after: %s", self.before, self.after)


def counted_fill(typed: DataFrame) -> tuple[DataFrame, GapReport]:
    """Fill gaps and count what is missing before and after. The counts before filling come
    from the pass that learns the means, those after it from one pass over the filled rows."""
    missing = [F.count_if(is_missing(c, typed.schema[c].dataType)).alias(c) for c in STUDY_COLUMNS]
    before = typed.agg(*missing, *[F.avg(c).alias(f"mean_{c}") for c in FILL_COLUMNS]).first()
    filled = clean.fill_mean(typed, FILL_COLUMNS, {c: before[f"mean_{c}"] or 0.0 for c in FILL_COLUMNS})
    after = filled.agg(*missing).first()
    return filled, GapReport(*({c: row[c] for c in STUDY_COLUMNS} for row in (before, after)))


def filled_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed listings with year and mileage gaps filled."""
    return fill_listings(typed_listings(spark, data_dir))


# ---------------------------------------------------------------- queries


def listing_load_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed listing table with integer years and a ``transmission`` column."""
    return typed_listings(spark, data_dir)


def listing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of every study column before cleaning, in one pass."""
    return profile.profile_columns(typed_listings(spark, data_dir), STUDY_COLUMNS)


def listing_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filled listings: NULL year and mileage replaced by truncated means.

    Missing values are counted before and after and logged; ``counted_fill`` hands the
    counts to callers and ``gap_fill_report`` tabulates them.
    """
    filled, gaps = counted_fill(typed_listings(spark, data_dir))
    gaps.log()
    return filled


def gap_fill_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per study column before and after filling, side by side."""
    typed = typed_listings(spark, data_dir)
    before = profile.missing_counts(typed, STUDY_COLUMNS).withColumnRenamed("missing", "missing_before")
    after = profile.missing_counts(fill_listings(typed), STUDY_COLUMNS).withColumnRenamed("missing", "missing_after")
    return before.join(after, "column_name")


def deduplicated_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed listings with repeated load batches removed: one row per listing_id.

    Copies of a listing are identical in every column, so distinct rows are distinct
    listings. Copies are dropped map-side before the shuffle, so a listing delivered many
    times costs one row per task, not one per copy.
    """
    return typed_listings(spark, data_dir).distinct()


def flag_missing_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per typed row, one never-NULL flag per study column saying whether it is missing."""
    return profile.flag_missing(typed_listings(spark, data_dir), STUDY_COLUMNS, keep=["listing_id"])


def column_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each integer study column and the integer a gap would be filled with."""
    return clean.column_means(typed_listings(spark, data_dir), INTEGER_COLUMNS)


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows that have both a year and a mileage."""
    return clean.drop_missing(typed_listings(spark, data_dir), FILL_COLUMNS)


def constant_column_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct counts per study column, flagging columns with one value."""
    return clean.constant_columns(typed_listings(spark, data_dir), STUDY_COLUMNS)


def filter_from_year(spark: SparkSession, data_dir: str, lo: int = 2012) -> DataFrame:
    """Filled listings registered in ``lo`` or later."""
    return clean.filter_min(filled_listings(spark, data_dir), "year", lo)


def describe_mileage_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample stddev, min and max of mileage and price after filling."""
    return profile.describe_columns(filled_listings(spark, data_dir), ["mileage", "price"])


def approx_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based medians of year, mileage and price after filling."""
    return profile.approx_medians(filled_listings(spark, data_dir), ["year", "mileage", "price"])


def exact_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact interpolated medians of year, mileage and price after filling."""
    return profile.exact_medians(filled_listings(spark, data_dir), ["year", "mileage", "price"])


# ---------------------------------------------------------------- SQL statements of the results

TYPED_LISTINGS_SQL = r"""
SELECT listing_id, model,
       TRY_CAST(NULLIF(regexp_extract(year, '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1), '') AS INTEGER) AS year,
       price, Transmission AS transmission, mileage, fuelType, engineSize, listed_at, loaded_at
FROM car_listings
"""

FILLED_LISTINGS_SQL = """
SELECT t.listing_id, t.model,
       coalesce(t.year, CAST(trunc(m.mean_year) AS INTEGER)) AS year,
       t.price, t.transmission,
       coalesce(t.mileage, CAST(trunc(m.mean_mileage) AS INTEGER)) AS mileage,
       t.fuelType, t.engineSize, t.listed_at, t.loaded_at
FROM typed t,
     (SELECT coalesce(avg(year), 0) AS mean_year, coalesce(avg(mileage), 0) AS mean_mileage FROM typed) m
"""


def with_typed(select_sql: str, *ctes: str) -> str:
    """``select_sql`` over the typed listings (``typed``) and any further named
    subqueries, each given as ``"name AS (...)"``."""
    parts = [f"typed AS ({TYPED_LISTINGS_SQL})", *ctes]
    return "WITH " + ",\n".join(parts) + "\n" + select_sql


def with_filled(select_sql: str, *ctes: str) -> str:
    """``select_sql`` over the typed and filled listings (``typed``, ``filled``)."""
    return with_typed(select_sql, f"filled AS ({FILLED_LISTINGS_SQL})", *ctes)


LISTING_LOAD_TYPED_SQL = TYPED_LISTINGS_SQL

LISTING_GAP_FILL_SQL = with_typed(FILLED_LISTINGS_SQL)

FLAG_MISSING_CELLS_SQL = with_typed(
    """
SELECT listing_id,
       model IS NULL OR model = '' AS model_missing,
       year IS NULL AS year_missing,
       price IS NULL AS price_missing,
       transmission IS NULL OR transmission = '' AS transmission_missing,
       mileage IS NULL AS mileage_missing,
       fuelType IS NULL OR fuelType = '' AS fuelType_missing,
       engineSize IS NULL OR isnan(engineSize) AS engineSize_missing
FROM typed
"""
)

COLUMN_MEANS_SQL = with_typed(
    """
SELECT 'year' AS column_name, count(year) AS n_values, coalesce(avg(year), 0) AS mean,
       CAST(trunc(coalesce(avg(year), 0)) AS INTEGER) AS fill_value FROM typed
UNION ALL
SELECT 'price', count(price), coalesce(avg(price), 0), CAST(trunc(coalesce(avg(price), 0)) AS INTEGER) FROM typed
UNION ALL
SELECT 'mileage', count(mileage), coalesce(avg(mileage), 0), CAST(trunc(coalesce(avg(mileage), 0)) AS INTEGER) FROM typed
"""
)

DROP_INCOMPLETE_ROWS_SQL = with_typed("SELECT * FROM typed WHERE year IS NOT NULL AND mileage IS NOT NULL")

CONSTANT_COLUMN_CHECK_SQL = with_typed(
    """
SELECT column_name, n_distinct, n_distinct <= 1 AS is_constant FROM (
  SELECT 'model' AS column_name, count(DISTINCT model) AS n_distinct FROM typed
  UNION ALL SELECT 'year', count(DISTINCT year) FROM typed
  UNION ALL SELECT 'price', count(DISTINCT price) FROM typed
  UNION ALL SELECT 'transmission', count(DISTINCT transmission) FROM typed
  UNION ALL SELECT 'mileage', count(DISTINCT mileage) FROM typed
  UNION ALL SELECT 'fuelType', count(DISTINCT fuelType) FROM typed
  UNION ALL SELECT 'engineSize', count(DISTINCT engineSize) FROM typed
)
"""
)

FILTER_FROM_YEAR_SQL = with_filled("SELECT * FROM filled WHERE year >= 2012")

DEDUPLICATED_LISTINGS_SQL = with_typed("SELECT DISTINCT * FROM typed")

DESCRIBE_MILEAGE_PRICE_SQL = with_filled(
    """
SELECT 'mileage' AS column_name, count(mileage) AS n_values, avg(mileage) AS mean,
       stddev_samp(mileage) AS stddev, min(mileage) AS min_value, max(mileage) AS max_value FROM filled
UNION ALL
SELECT 'price', count(price), avg(price), stddev_samp(price), min(price), max(price) FROM filled
"""
)

EXACT_MEDIANS_SQL = with_filled(
    """
SELECT 'year' AS column_name, count(year) AS n_values, CAST(quantile_cont(year, 0.5) AS DOUBLE) AS median FROM filled
UNION ALL SELECT 'mileage', count(mileage), CAST(quantile_cont(mileage, 0.5) AS DOUBLE) FROM filled
UNION ALL SELECT 'price', count(price), CAST(quantile_cont(price, 0.5) AS DOUBLE) FROM filled
"""
)

def _missing_union(source: str) -> str:
    rules = {
        "model": "model IS NULL OR model = ''",
        "year": "year IS NULL",
        "price": "price IS NULL",
        "transmission": "transmission IS NULL OR transmission = ''",
        "mileage": "mileage IS NULL",
        "fuelType": "fuelType IS NULL OR fuelType = ''",
        "engineSize": "engineSize IS NULL OR isnan(engineSize)",
    }
    return "\nUNION ALL ".join(
        f"SELECT '{c}' AS column_name, count_if({rule}) AS missing FROM {source}" for c, rule in rules.items()
    )


GAP_FILL_REPORT_SQL = with_filled(
    """
SELECT b.column_name, b.missing AS missing_before, a.missing AS missing_after
FROM before_fill b JOIN after_fill a USING (column_name)
""",
    f"before_fill AS ({_missing_union('typed')})",
    f"after_fill AS ({_missing_union('filled')})",
)

