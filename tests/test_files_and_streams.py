"""CSV reading and streaming jobs on small inputs built here: awkward CSV lines,
stops and restarts between arrivals, and running results equal to batch ones."""

import datetime as dt
import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from tabreg.plans.listings import TYPED_COLUMNS, type_listings
from tabreg.sources.tables import CAR_LISTINGS_SCHEMA, read_listing_csv_lines
from tabreg.streaming import jobs

# Made-up upload files: header with odd capitalisation, CR line ends, a blank line,
# a quoted name with a comma, a currency sign, 'n/a', a decimal year, six and
# eight fields, a leading blank and a repeated line.
FILE_A = [
    "Model,YEAR,price,Transmission,mileage,fuelType,EngineSize",
    "Keshix,2019,12450,Manual,30100,Petrol,1.6\r",
    "",
    '"Keshix, Sport",2020,£12450,Automatic,n/a,Diesel,2',
    " Zevelk,2019.0,9000,Manual,41000,Petrol",
    "Yalomi,2021,15000,Semi-Auto,12000,Hybrid,1.5,extra",
    "Yalomi,2021,15000,Semi-Auto,12000,Hybrid,1.5,extra",
]
FILE_B = ["model,year,price,transmission,mileage,fuelType,engineSize", "Quorix,2018,8000,Manual,60000,Diesel,1.2", "\r"]


def write_files(folder, files):
    for name, lines in files.items():
        with open(os.path.join(folder, name), "w", newline="") as fh:
            fh.write("\n".join(lines) + "\n")


def test_csv_reader_rules_and_line_numbers(spark):
    folder = tempfile.mkdtemp(prefix="tabreg-csv-")
    write_files(folder, {"a.csv": FILE_A, "b.csv": FILE_B})
    rows = read_listing_csv_lines(spark, folder).collect()
    got = {(os.path.basename(r["source_path"]), r["line_no"]): r for r in rows}
    assert sorted(got) == [("a.csv", 2), ("a.csv", 4), ("a.csv", 5), ("a.csv", 6), ("a.csv", 7), ("b.csv", 2)]
    first = got[("a.csv", 2)]
    assert (first["model"], first["year"], first["price"], first["engineSize"]) == ("Keshix", 2019, 12450, pytest.approx(1.6))
    quoted = got[("a.csv", 4)]
    assert quoted["model"] == "Keshix, Sport" and quoted["price"] is None and quoted["mileage"] is None
    assert quoted["fuelType"] == "Diesel" and quoted["engineSize"] == 2.0
    short = got[("a.csv", 5)]
    assert short["model"] == " Zevelk" and short["year"] is None and short["engineSize"] is None
    assert got[("a.csv", 6)]["engineSize"] == pytest.approx(1.5)
    assert got[("a.csv", 7)]["transmission"] == "Semi-Auto"


def listing_rows(start, n):
    base = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(start, start + n):
        fuel = [None, "", "Petrol", " Petrol", "Diesel"][i % 5]
        rows.append(
            (
                i,
                "M1" if i % 7 else "",
                ["2019", "2020.0", " 2021 ", "n/a", None][i % 5],
                None if i % 11 == 0 else 1000 * (i % 9),
                ["Manual", "AUTOMATIC", "", None][i % 4],
                None if i % 13 == 0 else 100 * i,
                fuel,
                float("nan") if i % 17 == 0 else 1.6,
                base + dt.timedelta(days=i % 10),
                base + dt.timedelta(days=i % 10 + (90 if i % 6 == 0 else 0)),
            )
        )
    return rows


def stage(spark, folder, rows, schema):
    spark.createDataFrame(rows, schema).repartition(2).write.mode("append").parquet(folder)


def multiset(rows):
    out = {}
    for r in rows:
        key = tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r)
        out[key] = out.get(key, 0) + 1
    return out


def test_ingest_survives_restarts_without_loss_or_repeats(spark):
    root = tempfile.mkdtemp(prefix="tabreg-stream-")
    landing, table, ckpt = (os.path.join(root, x) for x in ("landing", "table", "ckpt"))
    first, second = listing_rows(0, 60), listing_rows(60, 40) + listing_rows(0, 3)
    stage(spark, landing, first, CAR_LISTINGS_SCHEMA)
    jobs.ingest_listings(spark, landing, table, ckpt, max_files=1)
    jobs.ingest_listings(spark, landing, table, ckpt, max_files=1)
    stage(spark, landing, second, CAR_LISTINGS_SCHEMA)
    jobs.ingest_listings(spark, landing, table, ckpt, max_files=1)
    got = spark.read.parquet(table).select(*TYPED_COLUMNS).collect()
    expected = type_listings(spark.createDataFrame(first + second, CAR_LISTINGS_SCHEMA)).collect()
    assert multiset(got) == multiset(expected)


def test_running_aggregates_equal_batch_results(spark):
    root = tempfile.mkdtemp(prefix="tabreg-stream-")
    landing = os.path.join(root, "landing")
    rows = listing_rows(0, 80)
    outs = {}
    for k, part in enumerate([rows[:30], rows[30:]]):
        stage(spark, landing, part, CAR_LISTINGS_SCHEMA)
        for name, job in [
            ("missing", jobs.running_missing_counts),
            ("fuel", jobs.running_fuel_counts),
            ("daily", jobs.running_daily_stats),
        ]:
            outs[name] = os.path.join(root, name)
            job(spark, landing, outs[name], os.path.join(root, f"ckpt-{name}"), max_files=1)
    typed = type_listings(spark.createDataFrame(rows, CAR_LISTINGS_SCHEMA))
    missing = {r["column_name"]: r["missing"] for r in jobs.missing_counts_long(jobs.latest_result(spark, outs["missing"])).collect()}
    from tabreg.operators.profile import missing_counts

    assert missing == {r["column_name"]: r["missing"] for r in missing_counts(typed, list(missing)).collect()}
    fuel = {r["fuelType"]: r["n"] for r in jobs.latest_result(spark, outs["fuel"]).collect()}
    assert fuel == {r["fuelType"]: r["count"] for r in typed.groupBy("fuelType").count().collect()}
    daily = {r["listed_day"]: (r["n"], r["n_priced"]) for r in jobs.latest_result(spark, outs["daily"]).collect()}
    ref = typed.groupBy(F.to_date("listed_at").alias("d")).agg(F.count(F.lit(1)).alias("n"), F.count("price").alias("p"))
    assert daily == {r["d"]: (r["n"], r["p"]) for r in ref.collect()}


def test_gap_fill_uses_running_means(spark):
    root = tempfile.mkdtemp(prefix="tabreg-stream-")
    landing = os.path.join(root, "landing")
    rows = listing_rows(0, 50)
    out, state, ckpt = (os.path.join(root, x) for x in ("out", "state", "ckpt"))
    seen = []
    for part in [rows[:20], rows[20:]]:
        stage(spark, landing, part, CAR_LISTINGS_SCHEMA)
        jobs.running_gap_fill(spark, landing, out, state, ckpt, max_files=5)
        seen += part
    filled = spark.read.parquet(out)
    assert filled.count() == len(rows)
    assert filled.where(F.col("year").isNull() | F.col("mileage").isNull()).count() == 0
    last = filled.agg(F.max("batch_id")).collect()[0][0]
    typed = type_listings(spark.createDataFrame(seen, CAR_LISTINGS_SCHEMA))
    mean_mileage = typed.agg(F.avg("mileage")).collect()[0][0]
    fills = filled.where(F.col("batch_id") == last).select("fill_mileage").distinct().collect()
    assert [r[0] for r in fills] == [int(mean_mileage)]


def test_csv_stream_reads_each_file_once(spark):
    root = tempfile.mkdtemp(prefix="tabreg-csvstream-")
    watched, out, ckpt = (os.path.join(root, x) for x in ("watched", "out", "ckpt"))
    os.makedirs(watched)
    write_files(watched, {"a.csv": FILE_A})
    jobs.ingest_listing_csv(spark, watched, out, ckpt, max_files=1)
    write_files(watched, {"b.csv": FILE_B})
    jobs.ingest_listing_csv(spark, watched, out, ckpt, max_files=1)
    jobs.ingest_listing_csv(spark, watched, out, ckpt, max_files=1)
    streamed = sorted((os.path.basename(r["file_path"]), r["line_no"], r["model"], r["price"]) for r in jobs.read_batches(spark, out).collect())
    batch = sorted(
        (os.path.basename(r["source_path"]), r["line_no"], r["model"], r["price"]) for r in read_listing_csv_lines(spark, watched).collect()
    )
    assert streamed == batch


def test_many_small_csv_files_share_a_batch(spark):
    root = tempfile.mkdtemp(prefix="tabreg-csvmany-")
    watched, out, ckpt = f"{root}/in", f"{root}/out", f"{root}/ckpt"
    os.makedirs(watched)
    write_files(watched, {f"{i:02}.csv": FILE_B for i in range(12)})
    jobs.ingest_listing_csv(spark, watched, out, ckpt, max_bytes=6 * os.path.getsize(f"{watched}/00.csv"))
    write_files(watched, {f"{i:02}.csv": FILE_B for i in range(12, 20)})
    jobs.ingest_listing_csv(spark, watched, out, ckpt)
    assert sorted(n for n in os.listdir(out) if n.startswith("batch_id=")) == ["batch_id=0", "batch_id=1", "batch_id=2"]
    files = [os.path.basename(r["file_path"]) for r in jobs.read_batches(spark, out).select("file_path").distinct().collect()]
    assert sorted(files) == [f"{i:02}.csv" for i in range(20)]
