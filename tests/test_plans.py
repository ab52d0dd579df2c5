"""Physical plans: no Python on the row path of the SQL-shaped jobs, pruned scans,
pushed filters and partial aggregation before shuffles."""

import pytest

from tabreg.plans import exploration, features, listings, valuations


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [
    listings.listing_profile,
    listings.listing_gap_fill,
    listings.constant_column_check,
    listings.exact_medians,
    exploration.mean_price_by_year_transmission,
    exploration.mean_price_by_model,
    exploration.correlation_matrix,
    exploration.listings_sorted_by_year,
    exploration.listing_exploration,
    valuations.valuation_regression_metrics,
    valuations.valuation_metrics_by_month,
    features.train_test_split,
    features.compact_feature_vectors,
    features.wide_feature_vectors,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_udfs(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas"):
        assert node not in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    df = exploration.mean_price_by_year_transmission(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<year:string,price:int,Transmission:string>" in plan


def test_filters_reach_the_scan(spark, sf001):
    plan = plan_of(valuations.valuation_regression_metrics(spark, sf001))
    assert "PushedFilters: [IsNotNull(price), IsNotNull(prediction)]" in plan


def test_grouped_jobs_aggregate_before_the_shuffle(spark, sf001):
    plan = plan_of(exploration.mean_price_by_model(spark, sf001))
    assert plan.count("HashAggregate") >= 2 and "Exchange" in plan
