"""Operators on small tables built here, with awkward rows: NULLs, an empty string,
NaN, a zero label, ties and a constant column."""

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabreg.functions.columns import hash_bucket, parse_year_text, percent_error
from tabreg.operators import clean, explore, features, order, profile, split

EDGE_SCHEMA = T.StructType(
    [
        T.StructField("listing_id", T.LongType()),
        T.StructField("model", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("price", T.IntegerType()),
        T.StructField("transmission", T.StringType()),
        T.StructField("mileage", T.IntegerType()),
        T.StructField("fuelType", T.StringType()),
        T.StructField("engineSize", T.FloatType()),
    ]
)
EDGE_ROWS = [
    (1, "M1", 2015, 10000, "Manual", 60000, "Diesel", 2.0),
    (2, "M1", 2017, 18000, "Automatic", 30000, "Diesel", 2.0),
    (3, "M1", None, 21000, "Automatic", 20000, "Petrol", 1.5),
    (4, "M1", 2019, 30000, "Semi-Auto", None, "Petrol", float("nan")),
    (5, "M1", 2020, 30000, "", 1003, "Hybrid", 2.0),
    (6, "M1", 2020, 0, "Manual", 5000, None, 3.0),
]
STUDY = ["model", "year", "price", "transmission", "mileage", "fuelType", "engineSize"]


@pytest.fixture(scope="module")
def edge(spark):
    return spark.createDataFrame(EDGE_ROWS, EDGE_SCHEMA)


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_missing_counts_follow_type_rules(edge):
    got = as_dict(profile.missing_counts(edge, STUDY), "column_name", "missing")
    assert got == {"model": 0, "year": 1, "price": 0, "transmission": 1, "mileage": 1, "fuelType": 1, "engineSize": 1}


def test_flags_are_never_null(edge):
    flags = profile.flag_missing(edge, STUDY, keep=["listing_id"]).collect()
    assert all(v is not None for r in flags for v in r)
    by_id = {r["listing_id"]: r for r in flags}
    assert by_id[4]["engineSize_missing"] and by_id[5]["transmission_missing"] and by_id[6]["fuelType_missing"]
    assert not by_id[1]["engineSize_missing"]


def test_means_truncate_toward_zero(edge):
    means = {r["column_name"]: r for r in clean.column_means(edge, ["year", "mileage"]).collect()}
    assert means["year"]["mean"] == pytest.approx(2018.2)
    assert means["mileage"]["mean"] == pytest.approx(23200.6)
    assert means["year"]["fill_value"] == 2018 and means["mileage"]["fill_value"] == 23200
    filled = {r["listing_id"]: r for r in clean.fill_mean(edge, ["year", "mileage"]).collect()}
    assert filled[3]["year"] == 2018 and filled[4]["mileage"] == 23200
    assert filled[5]["transmission"] == "" and math.isnan(filled[4]["engineSize"])


def test_mean_of_empty_or_all_null_column_is_zero(spark):
    empty = spark.createDataFrame([], EDGE_SCHEMA)
    got = clean.column_means(empty, ["year"]).collect()[0]
    assert got["n_values"] == 0 and got["mean"] == 0.0 and got["fill_value"] == 0
    nulls = spark.createDataFrame([(1, None), (2, None)], "listing_id long, year int")
    filled = clean.fill_mean(nulls, ["year"]).collect()
    assert [r["year"] for r in filled] == [0, 0]


def test_exact_and_approximate_median(edge, spark):
    med = as_dict(profile.exact_medians(edge, ["price"]), "column_name", "median")
    assert med["price"] == 19500.0
    nums = spark.createDataFrame([(1,), (2,), (3,), (10,)], "x int")
    assert as_dict(profile.exact_medians(nums, ["x"]), "column_name", "median")["x"] == 2.5
    assert as_dict(profile.approx_medians(nums, ["x"]), "column_name", "approx_median")["x"] == 2.0


def test_drop_missing_and_constant(edge):
    kept = sorted(r["listing_id"] for r in clean.drop_missing(edge, ["year", "mileage"]).collect())
    assert kept == [1, 2, 5, 6]
    assert "model" not in clean.drop_constant(edge, STUDY).columns
    flags = as_dict(clean.constant_columns(edge, STUDY), "column_name", "is_constant")
    assert flags["model"] and not flags["price"]
    distinct = as_dict(clean.constant_columns(edge, STUDY), "column_name", "n_distinct")
    assert distinct["transmission"] == 4 and distinct["engineSize"] == 4


def test_top_k_breaks_ties_by_key(edge):
    top = order.top_k(edge, "price", "listing_id", 2, rank="price_rank").collect()
    assert [(r["price_rank"], r["listing_id"]) for r in top] == [(1, 4), (2, 5)]


def test_sorted_positions_are_gapless_and_ordered(spark):
    rows = [(i, (i * 7919) % 13) for i in range(500)] + [(1000, None), (1001, 5), (1001, 5)]
    df = spark.createDataFrame(rows, "k long, v int").repartition(5)
    out = order.sort_with_position(df, [F.col("v").asc_nulls_first()]).collect()
    assert sorted(r["position"] for r in out) == list(range(1, len(rows) + 1))
    by_pos = [r["v"] for r in sorted(out, key=lambda r: r["position"])]
    assert by_pos[0] is None
    assert by_pos[1:] == sorted(by_pos[1:])
    assert sorted((r["k"], r["v"]) for r in out) == sorted(rows, key=lambda r: (r[0], -1 if r[1] is None else r[1]))


def test_percent_error_never_divides_by_zero(edge):
    scored = edge.withColumn("prediction", F.lit(100.0)).select("listing_id", percent_error("prediction", "price").alias("e"))
    got = as_dict(scored, "listing_id", "e")
    assert got[6] is None
    assert got[1] == pytest.approx((100.0 - 10000.0) / 10000.0 * 100.0)


def test_year_text_parsing(spark):
    texts = ["2021", "2021.0", " 2021 ", "", "n/a", "unknown", None, "99999999999", "2019.5"]
    df = spark.createDataFrame([(t,) for t in texts], "y string").select(parse_year_text("y").alias("v"))
    assert [r["v"] for r in df.collect()] == [2021, 2021, 2021, None, None, None, None, None, 2019]


def test_split_is_stable_and_copies_stay_together(spark):
    rows = [(i,) for i in range(2000)] + [(7,), (7,)]
    a = split.with_split(spark.createDataFrame(rows, "listing_id long"), "listing_id")
    b = split.with_split(spark.createDataFrame(list(reversed(rows)), "listing_id long").repartition(7), "listing_id")
    sa = {(r["listing_id"], r["split"]) for r in a.collect()}
    sb = {(r["listing_id"], r["split"]) for r in b.collect()}
    assert sa == sb
    assert len({s for k, s in sa if k == 7}) == 1
    test_share = sum(1 for _, s in sa if s == "test") / len(sa)
    assert 0.2 < test_share < 0.3


def test_hash_bucket_matches_its_definition(spark):
    import hashlib

    df = spark.createDataFrame([(123,), (4100000019443,)], "k long").select("k", hash_bucket("k", 12345).alias("b"))
    for r in df.collect():
        digest = hashlib.md5(f"12345:{r['k']}".encode()).hexdigest()
        assert r["b"] == int(digest[:8], 16) % 100


def test_frequency_index_and_one_hot(edge):
    filled = clean.fill_mean(edge, ["year", "mileage"])
    enc = features.fit_encoder(filled, ["year"], ["fuelType"])
    assert enc.labels["fuelType"] == ["Diesel", "Petrol", "Hybrid"]
    out = features.one_hot_arrays(enc.transform(filled), ["fuelType"], {"fuelType": "v"}).collect()
    got = {r["listing_id"]: r["v"] for r in out}
    assert 6 not in got
    assert got[1] == [1.0, 0.0] and got[3] == [0.0, 1.0] and got[5] == [0.0, 0.0]


def test_empty_string_is_a_level(edge):
    enc = features.fit_encoder(edge, [], ["transmission"])
    assert "" in enc.labels["transmission"]
    assert enc.transform(edge).count() == 6


def test_sparse_slots_equal_assembled_vector(spark, edge):
    filled = clean.fill_mean(edge, ["year", "mileage"])
    enc = features.fit_encoder(filled, ["year", "mileage"], ["fuelType", "transmission", "year"])
    dense = {r["listing_id"]: r["f"] for r in features.dense_features(enc.transform(filled), "features", "f").collect()}
    sparse = enc.sparse_slots(enc.index_only(filled)).collect()
    for r in sparse:
        expanded = [0.0] * r["size"]
        for i, v in zip(r["slot_indices"], r["slot_values"]):
            expanded[i] = v
        assert expanded == dense[r["listing_id"]]
        assert r["slot_indices"] == sorted(r["slot_indices"])


def test_standardize_divides_by_sample_stddev(spark):
    from pyspark.ml.linalg import Vectors

    df = spark.createDataFrame([(Vectors.dense([1.0, 5.0]),), (Vectors.dense([3.0, 5.0]),)], ["features"])
    out = features.standardize(df).select(features.vector_to_array("scaled").alias("s")).collect()
    sd = math.sqrt(2.0)
    assert out[0]["s"] == pytest.approx([1.0 / sd, 0.0]) and out[1]["s"] == pytest.approx([3.0 / sd, 0.0])


def test_slot_categories(spark):
    df = spark.createDataFrame([([float(i), float(i % 2)],) for i in range(30)], "f array<double>")
    got = {r["slot"]: r for r in features.slot_categories(df, "f", 20).collect()}
    assert got[0]["n_distinct"] == 30 and not got[0]["is_categorical"] and got[0]["categories"] is None
    assert got[1]["categories"] == [0.0, 1.0] and got[1]["is_categorical"]


def test_correlation_handles_constant_and_nan(spark):
    rows = [(1.0, 2.0, 5.0), (2.0, 4.0, 5.0), (3.0, 6.5, 5.0), (float("nan"), 1.0, 5.0), (None, 3.0, 5.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    got = {(r["x"], r["y"]): r for r in explore.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert len(got) == 9
    assert got[("a", "b")]["n_pairs"] == 3 and got[("a", "b")]["r"] == got[("b", "a")]["r"]
    assert got[("a", "c")]["r"] is None and got[("a", "a")]["r"] == 1.0 and got[("c", "c")]["r"] is None


def test_skewness_is_population_moment_ratio(spark):
    xs = [1.0, 2.0, 3.0, 10.0]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    n = len(xs)
    mu = sum(xs) / n
    m2 = sum((x - mu) ** 2 for x in xs) / n
    m3 = sum((x - mu) ** 3 for x in xs) / n
    assert explore.skewness_of(df, "x").collect()[0]["skewness"] == pytest.approx(m3 / m2**1.5)
    const = spark.createDataFrame([(1.0,), (1.0,)], "x double")
    assert explore.skewness_of(const, "x").collect()[0]["skewness"] is None


def test_profile_quartiles_are_values_of_the_column(edge):
    prof = {r["column_name"]: r for r in profile.profile_columns(edge, STUDY).collect()}
    assert prof["model"]["mean"] is None and prof["model"]["approx_distinct"] == 1
    assert prof["engineSize"]["n_values"] == 6 and prof["engineSize"]["missing"] == 1
    assert prof["engineSize"]["max_value"] == 3.0
    assert prof["year"]["median"] in {2015.0, 2017.0, 2019.0, 2020.0}
    assert prof["year"]["stddev"] == pytest.approx(math.sqrt(4.7))


def test_assembling_a_null_number_is_an_error(edge):
    enc = features.fit_encoder(edge, ["year"], ["fuelType"])
    with pytest.raises(Exception):
        enc.transform(edge).collect()


def test_sort_by_puts_nulls_first(edge):
    years = [r["year"] for r in order.sort_by(edge, ["year"]).collect()]
    assert years[0] is None and years[1:] == sorted(years[1:])


def test_approx_distinct_is_close(edge):
    got = {r["column_name"]: r["approx_distinct"] for r in profile.approx_distinct(edge, ["price", "fuelType"]).collect()}
    assert got == {"price": 5, "fuelType": 3}


def test_vector_indexer_marks_low_cardinality_slots(spark):
    from pyspark.ml.linalg import Vectors

    df = spark.createDataFrame([(Vectors.dense([float(i), float(i % 2)]),) for i in range(40)], ["features"])
    model, out = features.index_vector(df, "features", "indexed", 20)
    assert set(model.categoryMaps) == {1}
    assert out.count() == 40


def test_sort_spreads_a_hot_value_over_partitions(spark):
    rows = [(i, 5 if i % 3 == 0 else i % 50) for i in range(3000)]
    df = spark.createDataFrame(rows, "k long, v int")
    out = order.sort_with_position(df, [F.col("v").asc_nulls_first()])
    sizes = [r["n"] for r in out.groupBy(F.spark_partition_id().alias("p")).agg(F.count(F.lit(1)).alias("n")).collect()]
    assert sum(sizes) == 3000
    assert max(sizes) < 1000
    positions = sorted(r["position"] for r in out.collect())
    assert positions == list(range(1, 3001))


@pytest.mark.parametrize(
    "values",
    [
        [7.0],
        [3.0, 3.0],
        [1.0] * 500 + [2.0] * 500,  # the two middle values differ and are both hot
        [float((i * 7919) % 4001) - 2000 for i in range(4001)],
        [1e300, -1e300, 0.5, 0.25] * 300 + [float(i) for i in range(900)],
    ],
)
def test_values_at_ranks_equal_sorting(spark, values):
    n = len(values)
    df = spark.createDataFrame([(v,) for v in values] + [(None,)] * 3, "x double").repartition(5)
    ranks = sorted({0, n // 4, (n - 1) // 2, n // 2, n - 1})
    got = profile.values_at_ranks(df, {"x": ranks}, {"x": n}, accuracy=50)  # a coarse sketch needs several turns
    assert got == {("x", k): sorted(values)[k] for k in ranks}
    assert profile.exact_medians(df, ["x"]).first()["median"] == df.agg(F.percentile("x", 0.5)).first()[0]


def test_median_of_a_column_without_values(spark):
    df = spark.createDataFrame([(None, 1), (None, 4)], "x int, y int")
    assert [tuple(r) for r in profile.exact_medians(df, ["x", "y"]).collect()] == [("x", 0, None), ("y", 2, 2.5)]


def test_large_dictionaries_are_joined_in_two_parts(spark):
    rows = [(i, "abc"[i % 3] if i % 4 else "a", i % 7 if i % 2 else 1) for i in range(200)] + [(200, None, 1)]
    df = spark.createDataFrame(rows, "id int, kind string, km int")
    cols = ["id", "kindIndex", "kmIndex"]
    whole, layout = features.index_by_rank(df, [], ["kind", "km"])
    parts, same = features.index_by_rank(df, [], ["kind", "km"], broadcast_levels=2, hot_levels=2)
    counted = features.fit_encoder(df, [], ["kind", "km"]).index_only(df)
    expected = sorted(map(tuple, counted.select(cols).collect()))
    assert sorted(map(tuple, whole.select(cols).collect())) == expected
    assert sorted(map(tuple, parts.select(cols).collect())) == expected
    assert layout == same and layout.levels == {"kind": 3, "km": 7}


def test_rows_are_indexed_where_they_are(spark):
    df = spark.createDataFrame([("a", 1), ("b", 2)], "kind string, km int")
    automatic = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = features.index_by_rank(df, [], ["kind", "km"])[0]._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", automatic)
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


@pytest.mark.parametrize(
    "values",
    [
        [],
        [4.0],
        [None] * 700 + [float(i % 90) for i in range(300)],
        [5.0 if i % 3 == 0 else float(i % 50) for i in range(3000)],
        [float("nan"), float("inf"), float("-inf"), None, 0.0] * 20 + [float(i) for i in range(200)],
    ],
)
def test_numbers_are_sorted_without_a_copy(spark, values):
    df = spark.createDataFrame(list(enumerate(values)), "k long, v double").repartition(5)
    out = order.sort_by_number(df, "v")
    assert out._jdf.queryExecution().executedPlan().toString().count("Exchange") == 2  # the test's own and one more
    rows = sorted(out.collect(), key=lambda r: r["position"])
    assert [r["position"] for r in rows] == list(range(1, len(values) + 1))
    assert sorted(r["k"] for r in rows) == list(range(len(values)))

    def rank(v):
        return (0, 0.0) if v is None else (2, 0.0) if math.isnan(v) else (1, v)

    assert [rank(r["v"]) for r in rows] == sorted(map(rank, values))
    if len(values) > 1000:
        sizes = [r["count"] for r in out.groupBy(F.spark_partition_id()).count().collect()]
        assert max(sizes) < len(values) / 4  # a third of the rows are equal
