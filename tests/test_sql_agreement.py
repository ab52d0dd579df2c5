"""Each job that has a SQL statement of its result must return the same rows as
DuckDB running that statement over the same tables."""

import pytest

from tabreg.plans import exploration, features, listings, market, valuations
from tests.helpers import assert_same_rows

CASES = [
    (listings.listing_load_typed, listings.LISTING_LOAD_TYPED_SQL),
    (listings.listing_gap_fill, listings.LISTING_GAP_FILL_SQL),
    (listings.gap_fill_report, listings.GAP_FILL_REPORT_SQL),
    (listings.flag_missing_cells, listings.FLAG_MISSING_CELLS_SQL),
    (listings.column_means, listings.COLUMN_MEANS_SQL),
    (listings.drop_incomplete_rows, listings.DROP_INCOMPLETE_ROWS_SQL),
    (listings.constant_column_check, listings.CONSTANT_COLUMN_CHECK_SQL),
    (listings.filter_from_year, listings.FILTER_FROM_YEAR_SQL),
    (listings.deduplicated_listings, listings.DEDUPLICATED_LISTINGS_SQL),
    (listings.describe_mileage_price, listings.DESCRIBE_MILEAGE_PRICE_SQL),
    (listings.exact_medians, listings.EXACT_MEDIANS_SQL),
    (exploration.fuel_type_counts, exploration.FUEL_TYPE_COUNTS_SQL),
    (exploration.mean_price_by_year_transmission, exploration.MEAN_PRICE_BY_YEAR_TRANSMISSION_SQL),
    (exploration.mean_price_by_year_fuel_type, exploration.MEAN_PRICE_BY_YEAR_FUEL_TYPE_SQL),
    (exploration.mean_price_by_year_engine_size, exploration.MEAN_PRICE_BY_YEAR_ENGINE_SIZE_SQL),
    (exploration.mean_price_by_model, exploration.MEAN_PRICE_BY_MODEL_SQL),
    (exploration.model_share_of_rows, exploration.MODEL_SHARE_OF_ROWS_SQL),
    (exploration.year_histogram, exploration.YEAR_HISTOGRAM_SQL),
    (exploration.year_skewness, exploration.YEAR_SKEWNESS_SQL),
    (exploration.price_by_year_bins, exploration.PRICE_BY_YEAR_BINS_SQL),
    (exploration.mileage_by_year_bins, exploration.MILEAGE_BY_YEAR_BINS_SQL),
    (exploration.price_by_mileage_bins, exploration.PRICE_BY_MILEAGE_BINS_SQL),
    (exploration.correlation_matrix, exploration.CORRELATION_MATRIX_SQL),
    (exploration.top_priced_listings, exploration.TOP_PRICED_LISTINGS_SQL),
    (valuations.valuation_regression_metrics, valuations.VALUATION_REGRESSION_METRICS_SQL),
    (valuations.valuation_percent_error, valuations.VALUATION_PERCENT_ERROR_SQL),
    (valuations.valuation_error_summary, valuations.VALUATION_ERROR_SUMMARY_SQL),
    (valuations.percent_error_histogram, valuations.PERCENT_ERROR_HISTOGRAM_SQL),
    (valuations.valuation_metrics_by_month, valuations.VALUATION_METRICS_BY_MONTH_SQL),
    (valuations.valuation_errors_by_segment, valuations.VALUATION_ERRORS_BY_SEGMENT_SQL),
    (valuations.model_version_duels, valuations.MODEL_VERSION_DUELS_SQL),
    (market.comparable_car_prices, market.COMPARABLE_CAR_PRICES_SQL),
    (market.depreciation_by_model, market.DEPRECIATION_BY_MODEL_SQL),
    (features.train_test_split, features.TRAIN_TEST_SPLIT_SQL),
    (features.category_indexes, features.CATEGORY_INDEXES_SQL),
    (features.index_price_correlation, features.INDEX_PRICE_CORRELATION_SQL),
    (features.one_hot_vectors, features.ONE_HOT_VECTORS_SQL),
    (features.compact_feature_vectors, features.COMPACT_FEATURE_VECTORS_SQL),
    (features.wide_feature_vectors, features.WIDE_FEATURE_VECTORS_SQL),
    (features.standardized_features, features.STANDARDIZED_FEATURES_SQL),
    (features.index_to_label_roundtrip, features.INDEX_TO_LABEL_ROUNDTRIP_SQL),
    (features.vector_slot_categories, features.VECTOR_SLOT_CATEGORIES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd_dir"])
def test_job_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), sql, data_dir, rel=1e-7, abs_tol=1e-7)
