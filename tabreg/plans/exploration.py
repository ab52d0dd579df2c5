"""Exploration of the filled listings: the tables behind the study's charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.operators import explore, order, profile
from tabreg.plans.listings import TYPED_COLUMNS, filled_listings, typed_listings, with_filled, with_typed


def fuel_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filled listings per exact fuelType value; NULL is its own row."""
    return explore.value_counts(typed_listings(spark, data_dir), "fuelType")


def _mean_price_by_year(spark: SparkSession, data_dir: str, series: str) -> DataFrame:
    return explore.grouped_mean(filled_listings(spark, data_dir), "price", ["year", series])


def mean_price_by_year_transmission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price per year and gearbox after filling."""
    return _mean_price_by_year(spark, data_dir, "transmission")


def mean_price_by_year_fuel_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price per year and fuel type after filling."""
    return _mean_price_by_year(spark, data_dir, "fuelType")


def mean_price_by_year_engine_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price per year and engine size after filling; all NaN sizes form one group."""
    return _mean_price_by_year(spark, data_dir, "engineSize")


def mean_price_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and price range per exact model text, over a heavily skewed column."""
    return explore.grouped_range(typed_listings(spark, data_dir), "price", ["model"])


def model_share_of_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and share of all filled rows per exact model text: the skew every
    grouped job must survive.

    The total comes from one global count, so the share needs no window over
    the groups (whose number grows with the free-text descriptions).
    """
    typed = typed_listings(spark, data_dir)
    total = typed.count()
    counts = explore.value_counts(typed, "model")
    return counts.select("model", "n", (F.col("n") / F.lit(float(total) if total else None)).alias("share"))


def year_histogram(spark: SparkSession, data_dir: str, width: int = 1) -> DataFrame:
    """Rows per registration-year bin after filling."""
    return explore.histogram(filled_listings(spark, data_dir), "year", width, "int")


def year_skewness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population skewness of registration years after filling."""
    return explore.skewness_of(filled_listings(spark, data_dir), "year")


def price_by_year_bins(spark: SparkSession, data_dir: str, width: int = 1) -> DataFrame:
    """Count, mean, min and max price per year bin after filling."""
    return explore.binned_trend(filled_listings(spark, data_dir), "year", "price", width, "int")


def mileage_by_year_bins(spark: SparkSession, data_dir: str, width: int = 1) -> DataFrame:
    """Count, mean, min and max mileage per year bin after filling."""
    return explore.binned_trend(filled_listings(spark, data_dir), "year", "mileage", width, "int")


def price_by_mileage_bins(spark: SparkSession, data_dir: str, width: int = 5000) -> DataFrame:
    """Count, mean, min and max price per mileage band after filling."""
    return explore.binned_trend(filled_listings(spark, data_dir), "mileage", "price", width, "bigint")


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r of every ordered pair of numeric study columns after filling."""
    return explore.correlation_matrix(filled_listings(spark, data_dir), ["year", "price", "mileage", "engineSize"])


def listings_sorted_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """All filled listings in ascending year with gapless positions."""
    filled = filled_listings(spark, data_dir)
    return order.sort_by_number(filled, "year")


def listings_sorted_by_mileage(spark: SparkSession, data_dir: str) -> DataFrame:
    """All filled listings in ascending mileage with gapless positions."""
    filled = filled_listings(spark, data_dir)
    return order.sort_by_number(filled, "mileage")


def top_priced_listings(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most expensive typed listings, ties broken by listing_id."""
    return order.top_k(typed_listings(spark, data_dir), "price", "listing_id", k, rank="price_rank")


def listing_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """A handful of typed listing rows."""
    return order.preview(typed_listings(spark, data_dir), n).select(*TYPED_COLUMNS)


def listing_exploration(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exploration stage as one long report over the filled listings.

    Sections: rows per fuel type; the year histogram; price and mileage per year;
    price per 5,000-mile band; count, mean, stddev, min and max of mileage and
    price; exact medians of year, mileage and price. Each row carries its section,
    a group key as text, and the statistics that apply (others NULL).

    All grouped sections come from one scan with grouping sets (fuel type, year,
    mileage band and the grand total), partially aggregated before the shuffle;
    the medians take a second pass.
    """
    filled = filled_listings(spark, data_dir).select(
        "year", "mileage", "price", "fuelType", explore.bin_start("mileage", 5000, "bigint").alias("band")
    )
    stats = filled.groupingSets([["fuelType"], ["year"], ["band"], []], "fuelType", "year", "band").agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("n"),
        F.count("price").alias("n_price"),
        F.avg("price").alias("mean_price"),
        F.stddev_samp("price").alias("sd_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg("mileage").alias("mean_mileage"),
        F.stddev_samp("mileage").alias("sd_mileage"),
        F.min("mileage").alias("min_mileage"),
        F.max("mileage").alias("max_mileage"),
    )
    # grouping_id sets one bit per grouping column left out: fuelType 4, year 2, band 1.
    by_fuel, by_year, by_band, total = F.col("gid") == 3, F.col("gid") == 5, F.col("gid") == 6, F.col("gid") == 7
    null = F.lit(None).cast("double")

    def section(name, where, key, n, mean=null, sd=null, lo=null, hi=null):
        return F.when(
            where,
            F.struct(
                F.lit(name).alias("section"),
                key.cast("string").alias("group_key"),
                n.cast("bigint").alias("n"),
                mean.cast("double").alias("mean"),
                sd.cast("double").alias("stddev"),
                lo.cast("double").alias("min_value"),
                hi.cast("double").alias("max_value"),
                null.alias("median"),
            ),
        )

    price = [F.col("mean_price"), null, F.col("min_price"), F.col("max_price")]
    entries = F.array(
        section("fuel_type_counts", by_fuel, F.col("fuelType"), F.col("n")),
        section("year_histogram", by_year, F.col("year"), F.col("n")),
        section("price_by_year", by_year & (F.col("n_price") > 0), F.col("year"), F.col("n_price"), *price),
        section(
            "mileage_by_year", by_year, F.col("year"), F.col("n"),
            F.col("mean_mileage"), null, F.col("min_mileage"), F.col("max_mileage"),
        ),
        section("price_by_mileage_band", by_band & (F.col("n_price") > 0), F.col("band"), F.col("n_price"), *price),
        section(
            "describe", total, F.lit("mileage"), F.col("n"),
            F.col("mean_mileage"), F.col("sd_mileage"), F.col("min_mileage"), F.col("max_mileage"),
        ),
        section(
            "describe", total, F.lit("price"), F.col("n_price"),
            F.col("mean_price"), F.col("sd_price"), F.col("min_price"), F.col("max_price"),
        ),
    )
    grouped = stats.select(F.inline(F.filter(entries, lambda e: e.isNotNull())))
    medians = profile.exact_medians(filled, ["year", "mileage", "price"]).select(
        F.lit("median").alias("section"),
        F.col("column_name").alias("group_key"),
        F.col("n_values").alias("n"),
        null.alias("mean"),
        null.alias("stddev"),
        null.alias("min_value"),
        null.alias("max_value"),
        F.col("median"),
    )
    return grouped.unionByName(medians)


# ---------------------------------------------------------------- SQL statements of the results

FUEL_TYPE_COUNTS_SQL = with_filled("SELECT fuelType, count(*) AS n FROM filled GROUP BY fuelType")


def _mean_price_sql(series: str) -> str:
    return with_filled(
        f"""
SELECT year, {series}, count(*) AS n, count(price) AS n_priced, avg(price) AS mean_price
FROM filled GROUP BY year, {series}
"""
    )


MEAN_PRICE_BY_YEAR_TRANSMISSION_SQL = _mean_price_sql("transmission")
MEAN_PRICE_BY_YEAR_FUEL_TYPE_SQL = _mean_price_sql("fuelType")
MEAN_PRICE_BY_YEAR_ENGINE_SIZE_SQL = _mean_price_sql("engineSize")

MEAN_PRICE_BY_MODEL_SQL = with_filled(
    """
SELECT model, count(*) AS n, count(price) AS n_priced, avg(price) AS mean_price,
       min(price) AS min_price, max(price) AS max_price
FROM filled GROUP BY model
"""
)

MODEL_SHARE_OF_ROWS_SQL = with_filled(
    "SELECT model, count(*) AS n, count(*) / (SELECT count(*) FROM filled) AS share FROM filled GROUP BY model"
)

YEAR_HISTOGRAM_SQL = with_filled(
    "SELECT CAST(floor(year / 1) * 1 AS INTEGER) AS bin_start, count(*) AS n FROM filled GROUP BY 1"
)

YEAR_SKEWNESS_SQL = with_filled(
    """
SELECT n, mean,
       CASE WHEN n = 0 OR m2 = 0 THEN NULL ELSE m3 / pow(m2, 1.5) END AS skewness
FROM (
  SELECT count(year) AS n, avg(year) AS mean,
         avg(pow(year - (SELECT avg(year) FROM filled), 2)) AS m2,
         avg(pow(year - (SELECT avg(year) FROM filled), 3)) AS m3
  FROM filled
)
"""
)

PRICE_BY_YEAR_BINS_SQL = with_filled(
    """
SELECT CAST(floor(year / 1) * 1 AS INTEGER) AS bin_start, count(*) AS n, avg(price) AS mean_price,
       min(price) AS min_price, max(price) AS max_price
FROM filled WHERE price IS NOT NULL GROUP BY 1
"""
)

MILEAGE_BY_YEAR_BINS_SQL = with_filled(
    """
SELECT CAST(floor(year / 1) * 1 AS INTEGER) AS bin_start, count(*) AS n, avg(mileage) AS mean_mileage,
       min(mileage) AS min_mileage, max(mileage) AS max_mileage
FROM filled WHERE mileage IS NOT NULL GROUP BY 1
"""
)

PRICE_BY_MILEAGE_BINS_SQL = with_filled(
    """
SELECT CAST(floor(mileage / 5000) * 5000 AS BIGINT) AS bin_start, count(*) AS n, avg(price) AS mean_price,
       min(price) AS min_price, max(price) AS max_price
FROM filled WHERE price IS NOT NULL GROUP BY 1
"""
)


def _pair_sql(x: str, y: str) -> str:
    def clean(c: str) -> str:
        return f"CASE WHEN NOT isnan({c}) THEN {c} END" if c == "engineSize" else c

    cx, cy = clean(x), clean(y)
    both = f"({cx}) IS NOT NULL AND ({cy}) IS NOT NULL"
    if x == y:
        r = f"CASE WHEN stddev_pop(CASE WHEN {both} THEN {cx} END) > 0 THEN 1.0 END"
    else:
        r = (
            f"covar_pop(CASE WHEN {both} THEN {cx} END, CASE WHEN {both} THEN {cy} END) / "
            f"nullif(stddev_pop(CASE WHEN {both} THEN {cx} END) * stddev_pop(CASE WHEN {both} THEN {cy} END), 0)"
        )
    return f"SELECT '{x}' AS x, '{y}' AS y, count_if({both}) AS n_pairs, CAST({r} AS DOUBLE) AS r FROM filled"


_CORR_COLUMNS = ["year", "price", "mileage", "engineSize"]
CORRELATION_MATRIX_SQL = with_filled(
    "\nUNION ALL\n".join(_pair_sql(x, y) for x in _CORR_COLUMNS for y in _CORR_COLUMNS)
)

TOP_PRICED_LISTINGS_SQL = with_typed(
    """
SELECT CAST(row_number() OVER (ORDER BY price DESC NULLS LAST, listing_id) AS INTEGER) AS price_rank, *
FROM typed ORDER BY price DESC NULLS LAST, listing_id LIMIT 10
"""
)
