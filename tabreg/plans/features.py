"""Splitting and encoding the filled listings for the price models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.operators import explore, features, split
from tabreg.plans.listings import filled_listings, typed_listings, with_filled

# The compact layout feeds the three price models; the wide one feeds
# correlation and PCA. Numeric slots come first, then one-hot blocks.
COMPACT_NUMERIC = ["year", "mileage"]
COMPACT_CATEGORICAL = ["fuelType", "transmission"]
WIDE_CATEGORICAL = ["fuelType", "transmission", "year", "mileage"]

SPLIT_SEED = 12345
TEST_SHARE = 25


def compact_encoder(filled: DataFrame) -> features.FeatureEncoder:
    """Dictionaries fitted on all filled rows, as the study does."""
    return features.fit_encoder(filled, COMPACT_NUMERIC, COMPACT_CATEGORICAL)


def compact_rows(spark: SparkSession, data_dir: str, filled: DataFrame | None = None) -> tuple[DataFrame, features.FeatureEncoder]:
    """Filled rows with non-NULL fuelType and transmission and their compact vector."""
    filled = filled_listings(spark, data_dir) if filled is None else filled
    encoder = compact_encoder(filled)
    return encoder.transform(filled), encoder


def wide_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, features.SlotLayout]:
    """Filled rows with their four frequency indexes and the wide sparse slots."""
    indexed, layout = features.index_by_rank(filled_listings(spark, data_dir), COMPACT_NUMERIC, WIDE_CATEGORICAL)
    return layout.sparse_slots(indexed), layout


# ---------------------------------------------------------------- queries


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct listing's seeded hash bucket and its 75/25 side."""
    return split.split_assignments(typed_listings(spark, data_dir), "listing_id", SPLIT_SEED, TEST_SHARE)


def category_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The frequency-ranked dictionaries of fuelType, transmission, year and mileage."""
    ranks = features.rank_levels(filled_listings(spark, data_dir), WIDE_CATEGORICAL)
    return ranks.select("column_name", "level_text", "level_index", "n")


def one_hot_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot arrays of fuel type and transmission; the last level is all zeros."""
    encoded, _ = compact_rows(spark, data_dir)
    names = {"fuelType": "fuel_vec", "transmission": "transmission_vec"}
    return features.one_hot_arrays(encoded, COMPACT_CATEGORICAL, names).select(
        "listing_id", "fuelType", "transmission", "fuel_vec", "transmission_vec"
    )


def compact_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """year, mileage and the fuel and gearbox one-hot blocks as one dense list."""
    encoded, _ = compact_rows(spark, data_dir)
    return features.dense_features(encoded).select("listing_id", "price", "features")


def wide_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide layout as sparse slots; mileage 0 and last levels give no entry."""
    rows, _ = wide_rows(spark, data_dir)
    return rows.select("listing_id", "price", "size", "slot_indices", "slot_values")


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact features divided by each slot's sample standard deviation, not centred."""
    encoded, _ = compact_rows(spark, data_dir)
    scaled = features.standardize(encoded, "features", "scaled", with_mean=False)
    return scaled.select("listing_id", features.vector_to_array(F.col("scaled")).alias("features"))


def index_to_label_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indexes of fuel type and gearbox mapped back to their level text."""
    encoded, encoder = compact_rows(spark, data_dir)
    labels = encoder.labels
    out = features.index_to_label(encoded, "fuelTypeIndex", "fuel_label", labels["fuelType"])
    out = features.index_to_label(out, "transmissionIndex", "transmission_label", labels["transmission"])
    return out.select(
        "listing_id",
        F.col("fuelTypeIndex").alias("fuel_index"),
        "fuel_label",
        F.col("transmissionIndex").alias("transmission_index"),
        "transmission_label",
    )


def vector_slot_categories(spark: SparkSession, data_dir: str, max_categories: int = 20) -> DataFrame:
    """Which compact slots take at most ``max_categories`` distinct values."""
    encoded, _ = compact_rows(spark, data_dir)
    dense = features.dense_features(encoded).select("features")
    return features.slot_categories(dense, "features", max_categories)


def index_price_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r of price with the frequency index of each wide-layout column."""
    rows, _ = wide_rows(spark, data_dir)
    indexed = rows.where(F.col("price").isNotNull())
    cols = [features.index_col(c) for c in WIDE_CATEGORICAL]
    return explore.label_correlation(indexed, cols, "price", name="feature")


# ---------------------------------------------------------------- SQL statements of the results

TRAIN_TEST_SPLIT_SQL = with_filled(
    """
SELECT listing_id, bucket, CASE WHEN bucket >= 75 THEN 'test' ELSE 'train' END AS split
FROM (
  SELECT listing_id,
         CAST(CAST(('0x' || substr(md5('12345:' || CAST(listing_id AS VARCHAR)), 1, 8)) AS BIGINT) % 100 AS INTEGER) AS bucket
  FROM (SELECT DISTINCT listing_id FROM filled)
)
"""
)

# Each column's dictionary: levels counted over the rows the sequential indexers
# keep, ranked by count descending and then by text in code-point order.
_LEVEL_CTES = (
    """levels AS (
  SELECT 'fuelType' AS column_name, fuelType AS level_text, count(*) AS n
  FROM filled WHERE fuelType IS NOT NULL GROUP BY 2
  UNION ALL
  SELECT 'transmission', transmission, count(*)
  FROM filled WHERE fuelType IS NOT NULL AND transmission IS NOT NULL GROUP BY 2
  UNION ALL
  SELECT 'year', CAST(year AS VARCHAR), count(*)
  FROM filled WHERE fuelType IS NOT NULL AND transmission IS NOT NULL GROUP BY 2
  UNION ALL
  SELECT 'mileage', CAST(mileage AS VARCHAR), count(*)
  FROM filled WHERE fuelType IS NOT NULL AND transmission IS NOT NULL GROUP BY 2
)""",
    """ranked AS (
  SELECT column_name, level_text,
         CAST(row_number() OVER (PARTITION BY column_name ORDER BY n DESC, level_text COLLATE C) - 1 AS INTEGER) AS level_index,
         n
  FROM levels
)""",
    "sizes AS (SELECT column_name, count(*) AS m FROM ranked GROUP BY column_name)",
)

# Compact rows: fuel and gearbox indexes, their one-hot lists and the dense vector.
_COMPACT_CTES = (
    """coded AS (
  SELECT f.*, a.level_index AS fi, b.level_index AS ti,
         (SELECT m FROM sizes WHERE column_name = 'fuelType') AS fm,
         (SELECT m FROM sizes WHERE column_name = 'transmission') AS tm
  FROM filled f
  JOIN ranked a ON a.column_name = 'fuelType' AND a.level_text = f.fuelType
  JOIN ranked b ON b.column_name = 'transmission' AND b.level_text = f.transmission
)""",
    """hot AS (
  SELECT *,
         list_transform(range(fm - 1), lambda i: CAST(CASE WHEN i = fi THEN 1 ELSE 0 END AS DOUBLE)) AS fuel_vec,
         list_transform(range(tm - 1), lambda i: CAST(CASE WHEN i = ti THEN 1 ELSE 0 END AS DOUBLE)) AS transmission_vec
  FROM coded
)""",
    """compact AS (
  SELECT *, [CAST(year AS DOUBLE), CAST(mileage AS DOUBLE)] || fuel_vec || transmission_vec AS features FROM hot
)""",
)

# One row per (compact row, slot) with the slot's value.
_CELL_CTES = (
    "numbered AS (SELECT row_number() OVER () AS rid, listing_id, features FROM compact)",
    """cells AS (
  SELECT rid, listing_id, CAST(s.slot - 1 AS INTEGER) AS slot, features[s.slot] AS v
  FROM numbered, LATERAL (SELECT unnest(range(1, len(features) + 1)) AS slot) s
)""",
)


def _over_levels(select_sql: str, *ctes: str) -> str:
    return with_filled(select_sql, *_LEVEL_CTES, *ctes)


def _over_compact(select_sql: str, *ctes: str) -> str:
    return _over_levels(select_sql, *_COMPACT_CTES, *ctes)


CATEGORY_INDEXES_SQL = _over_levels("SELECT column_name, level_text, level_index, n FROM ranked")

INDEX_PRICE_CORRELATION_SQL = _over_levels(
    """
SELECT 'fuelTypeIndex' AS feature, count(*) AS n_pairs,
       covar_pop(fuelTypeIndex, price) / nullif(stddev_pop(fuelTypeIndex) * stddev_pop(price), 0) AS r FROM indexed
UNION ALL SELECT 'transmissionIndex', count(*),
       covar_pop(transmissionIndex, price) / nullif(stddev_pop(transmissionIndex) * stddev_pop(price), 0) FROM indexed
UNION ALL SELECT 'yearIndex', count(*),
       covar_pop(yearIndex, price) / nullif(stddev_pop(yearIndex) * stddev_pop(price), 0) FROM indexed
UNION ALL SELECT 'mileageIndex', count(*),
       covar_pop(mileageIndex, price) / nullif(stddev_pop(mileageIndex) * stddev_pop(price), 0) FROM indexed
""",
    """indexed AS (
  SELECT f.price,
         CAST(a.level_index AS DOUBLE) AS fuelTypeIndex, CAST(b.level_index AS DOUBLE) AS transmissionIndex,
         CAST(c.level_index AS DOUBLE) AS yearIndex, CAST(d.level_index AS DOUBLE) AS mileageIndex
  FROM filled f
  JOIN ranked a ON a.column_name = 'fuelType' AND a.level_text = f.fuelType
  JOIN ranked b ON b.column_name = 'transmission' AND b.level_text = f.transmission
  JOIN ranked c ON c.column_name = 'year' AND c.level_text = CAST(f.year AS VARCHAR)
  JOIN ranked d ON d.column_name = 'mileage' AND d.level_text = CAST(f.mileage AS VARCHAR)
  WHERE f.price IS NOT NULL
)""",
)

ONE_HOT_VECTORS_SQL = _over_compact("SELECT listing_id, fuelType, transmission, fuel_vec, transmission_vec FROM hot")

COMPACT_FEATURE_VECTORS_SQL = _over_compact("SELECT listing_id, price, features FROM compact")

INDEX_TO_LABEL_ROUNDTRIP_SQL = _over_compact(
    """
SELECT listing_id, CAST(fi AS DOUBLE) AS fuel_index, fuelType AS fuel_label,
       CAST(ti AS DOUBLE) AS transmission_index, transmission AS transmission_label
FROM coded
"""
)

STANDARDIZED_FEATURES_SQL = _over_compact(
    """
SELECT listing_id,
       list(CASE WHEN sd.s IS NULL OR sd.s = 0 THEN 0.0 ELSE v / sd.s END ORDER BY cells.slot) AS features
FROM cells JOIN sd USING (slot)
GROUP BY rid, listing_id
""",
    *_CELL_CTES,
    "sd AS (SELECT slot, stddev_samp(v) AS s FROM cells GROUP BY slot)",
)

VECTOR_SLOT_CATEGORIES_SQL = _over_compact(
    """
SELECT slot, count(DISTINCT v) AS n_distinct, count(DISTINCT v) <= 20 AS is_categorical,
       CASE WHEN count(DISTINCT v) <= 20 THEN list(DISTINCT v ORDER BY v) END AS categories
FROM cells GROUP BY slot
""",
    *_CELL_CTES,
)

WIDE_FEATURE_VECTORS_SQL = _over_compact(
    """
SELECT listing_id, price, size,
       list_transform(e, lambda x: CAST(x.i AS INTEGER)) AS slot_indices,
       list_transform(e, lambda x: x.v) AS slot_values
FROM entries
""",
    """wide AS (
  SELECT c.listing_id, c.price, c.fi, c.ti, c.fm, c.tm, y.level_index AS yi, k.level_index AS ki,
         (SELECT m FROM sizes WHERE column_name = 'year') AS ym,
         (SELECT m FROM sizes WHERE column_name = 'mileage') AS km,
         c.year, c.mileage
  FROM coded c
  JOIN ranked y ON y.column_name = 'year' AND y.level_text = CAST(c.year AS VARCHAR)
  JOIN ranked k ON k.column_name = 'mileage' AND k.level_text = CAST(c.mileage AS VARCHAR)
)""",
    """entries AS (
  SELECT listing_id, price, CAST(2 + (fm - 1) + (tm - 1) + (ym - 1) + (km - 1) AS INTEGER) AS size,
         list_filter([
           {'i': 0, 'v': CAST(year AS DOUBLE)},
           {'i': 1, 'v': CAST(mileage AS DOUBLE)},
           {'i': CASE WHEN fi < fm - 1 THEN 2 + fi END, 'v': 1.0::DOUBLE},
           {'i': CASE WHEN ti < tm - 1 THEN 2 + (fm - 1) + ti END, 'v': 1.0::DOUBLE},
           {'i': CASE WHEN yi < ym - 1 THEN 2 + (fm - 1) + (tm - 1) + yi END, 'v': 1.0::DOUBLE},
           {'i': CASE WHEN ki < km - 1 THEN 2 + (fm - 1) + (tm - 1) + (ym - 1) + ki END, 'v': 1.0::DOUBLE}
         ], lambda e: e.i IS NOT NULL AND e.v <> 0) AS e
  FROM wide
)""",
)
