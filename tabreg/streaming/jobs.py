"""Streaming versions of the study's ingestion and monitoring jobs.

Row outputs go to Spark's file sink, which commits each micro-batch exactly once
through its metadata log. Running aggregates keep their state in the streaming
state store and publish the complete result of every micro-batch under
``<table>/batch_id=<n>``, overwriting on replay, so the newest batch folder is
always the current answer.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tabreg.functions.columns import is_missing, truncate_to_int
from tabreg.operators import models
from tabreg.operators.clean import fill_mean
from tabreg.plans.listings import STUDY_COLUMNS, type_listings
from tabreg.sources.tables import (
    CAR_LISTINGS_SCHEMA,
    NON_BLANK,
    TEXT_LINE_SCHEMA,
    VALUATIONS_SCHEMA,
    number_in_files,
    parse_listing_csv_text,
)
from tabreg.streaming.sources import parquet_stream, text_stream


def run_available(query: StreamingQuery) -> StreamingQuery:
    """Wait until an ``availableNow`` query has consumed its input and stopped."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def append_rows(rows: DataFrame, table: str, checkpoint: str, name: str | None = None) -> StreamingQuery:
    """Append a stream of rows to a Parquet table, exactly once."""
    writer = rows.writeStream.format("parquet").option("path", table).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return run_available(writer.trigger(availableNow=True).start())


def publish_complete(aggregated: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Run a stateful aggregation and publish each micro-batch's complete result."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")

    query = (
        aggregated.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )
    return run_available(query)


def latest_result(spark: SparkSession, table: str) -> DataFrame:
    """The newest published result of a running aggregate."""
    published = spark.read.parquet(table)
    newest = published.agg(F.max("batch_id")).first()[0]
    return published.where(F.col("batch_id") == newest).drop("batch_id")


# ---------------------------------------------------------------- running aggregates


def missing_count_aggregate(typed: DataFrame) -> DataFrame:
    """Running missing-value counts, one column per study column."""
    return typed.agg(
        *[F.sum(is_missing(c, typed.schema[c].dataType).cast("long")).alias(c) for c in STUDY_COLUMNS]
    )


def missing_counts_long(wide: DataFrame) -> DataFrame:
    """The running missing counts as one row per study column."""
    return wide.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias("missing"))
                    for c in STUDY_COLUMNS
                ]
            )
        )
    )


def fuel_count_aggregate(typed: DataFrame) -> DataFrame:
    """Running rows per exact fuelType value, NULL included."""
    return typed.groupBy("fuelType").agg(F.count(F.lit(1)).alias("n"))


def daily_listing_aggregate(typed: DataFrame) -> DataFrame:
    """Per publication day: rows, priced rows and mean price.

    No watermark: a listing loaded months late still updates its own day, and the
    state holds one small row per calendar day.
    """
    return typed.groupBy(F.to_date(F.col("listed_at")).alias("listed_day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.count(F.col("price")).cast("bigint").alias("n_priced"),
        F.avg(F.col("price")).alias("mean_price"),
    )


def valuation_metric_aggregate(valuations: DataFrame) -> DataFrame:
    """Running regression metrics per model version from mergeable sums.

    SST comes from the running population variance of the labels, which Spark
    merges exactly across micro-batches.
    """
    usable = valuations.where(
        F.col("price").isNotNull() & F.col("prediction").isNotNull() & ~F.isnan(F.col("prediction"))
    )
    err = F.col("prediction") - F.col("price").cast("double")
    agg = usable.groupBy("model_version").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(err * err).alias("sse"),
        F.sum(F.abs(err)).alias("sae"),
        F.var_pop(F.col("price").cast("double")).alias("var_price"),
    )
    return agg


def valuation_metrics_from_sums(sums: DataFrame) -> DataFrame:
    """n, MSE, RMSE, MAE and R^2 per model version from the running sums."""
    sst = F.col("var_price") * F.col("n")
    return sums.select(
        "model_version",
        F.col("n").cast("bigint").alias("n"),
        (F.col("sse") / F.col("n")).alias("mse"),
        F.sqrt(F.col("sse") / F.col("n")).alias("rmse"),
        (F.col("sae") / F.col("n")).alias("mae"),
        F.when(sst > 0, F.lit(1.0) - F.try_divide(F.col("sse"), sst)).alias("r2"),
    )


# ---------------------------------------------------------------- gap filling with running means


def gap_fill_batches(stream: DataFrame, table: str, state: str, checkpoint: str, cols=("year", "mileage")) -> StreamingQuery:
    """Fill NULLs in each micro-batch with the running means over every row seen so
    far (this batch included), truncated into the integer columns.

    The running sums are a one-row table per batch under ``state``; rows go to
    ``table/batch_id=<n>``. Both are overwritten when a batch is replayed, so a
    restart never counts a row twice.
    """
    cols = list(cols)
    sums_schema = T.StructType(
        [T.StructField(f"n_{c}", T.LongType()) for c in cols] + [T.StructField(f"s_{c}", T.DoubleType()) for c in cols]
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch_id > 0:
            prev = spark.read.schema(sums_schema).parquet(f"{state}/batch_id={batch_id - 1}").collect()[0]
        else:
            prev = {**{f"n_{c}": 0 for c in cols}, **{f"s_{c}": 0.0 for c in cols}}
        batch = batch.persist()
        now = batch.agg(
            *[F.count(F.col(c)).alias(f"n_{c}") for c in cols],
            *[F.sum(F.col(c).cast("double")).alias(f"s_{c}") for c in cols],
        ).collect()[0]
        total = {}
        for c in cols:
            total[f"n_{c}"] = int(prev[f"n_{c}"]) + int(now[f"n_{c}"] or 0)
            total[f"s_{c}"] = float(prev[f"s_{c}"]) + float(now[f"s_{c}"] or 0.0)
        means = {c: (total[f"s_{c}"] / total[f"n_{c}"] if total[f"n_{c}"] else 0.0) for c in cols}
        filled = fill_mean(batch, cols, means)
        filled = filled.withColumns({f"fill_{c}": F.lit(truncate_to_int(means[c])) for c in cols})
        filled.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")
        spark.createDataFrame([tuple(total[f.name] for f in sums_schema.fields)], sums_schema).write.mode(
            "overwrite"
        ).parquet(f"{state}/batch_id={batch_id}")
        batch.unpersist()

    query = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(process).trigger(availableNow=True).start()
    return run_available(query)


# ---------------------------------------------------------------- CSV files arriving in a folder

# Uploaded files read in one micro-batch, in bytes.
CSV_BATCH_BYTES = 1 << 30


def csv_line_batches(
    stream: DataFrame,
    table: str,
    checkpoint: str,
    parse: Callable[[DataFrame], DataFrame],
) -> StreamingQuery:
    """Turn each micro-batch of text lines (whole files) into typed rows.

    Lines are numbered within their file split by split; the header (the first
    non-blank line) and blank lines are dropped and ``parse`` turns the remaining
    lines into typed columns. Each batch is written to ``table/batch_id=<n>``
    (overwritten on replay); the file source's log guarantees each file is in
    exactly one batch.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        numbered = number_in_files(batch, "file_path", "file_block_start", keep=F.col("value").rlike(NON_BLANK))
        data = numbered.where(F.col("value").rlike(NON_BLANK) & (F.col("_kept") > 1))
        data = data.withColumn("line_no", F.col("_pos")).drop("_pos", "_kept")
        parse(data).write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")

    query = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(process).trigger(availableNow=True).start()
    return run_available(query)


# ---------------------------------------------------------------- ready-made jobs over landing folders


def _typed_listing_stream(spark: SparkSession, source: str, max_files: int | None) -> DataFrame:
    return type_listings(parquet_stream(spark, source, CAR_LISTINGS_SCHEMA, max_files))


def ingest_listings(spark: SparkSession, source: str, table: str, checkpoint: str, max_files: int | None = None) -> StreamingQuery:
    """Type the listing files arriving under ``source`` and append them to ``table``."""
    return append_rows(_typed_listing_stream(spark, source, max_files), table, checkpoint)


def running_missing_counts(spark: SparkSession, source: str, table: str, checkpoint: str, max_files: int | None = None) -> StreamingQuery:
    """Keep missing-value counts per study column over listing files arriving under ``source``."""
    return publish_complete(missing_count_aggregate(_typed_listing_stream(spark, source, max_files)), table, checkpoint)


def running_fuel_counts(spark: SparkSession, source: str, table: str, checkpoint: str, max_files: int | None = None) -> StreamingQuery:
    """Keep listing counts per fuel type over arriving listing files."""
    return publish_complete(fuel_count_aggregate(_typed_listing_stream(spark, source, max_files)), table, checkpoint)


def running_daily_stats(spark: SparkSession, source: str, table: str, checkpoint: str, max_files: int | None = None) -> StreamingQuery:
    """Keep per-publication-day counts and mean price, late listings included."""
    return publish_complete(daily_listing_aggregate(_typed_listing_stream(spark, source, max_files)), table, checkpoint)


def running_gap_fill(spark: SparkSession, source: str, table: str, state: str, checkpoint: str, max_files: int | None = None) -> StreamingQuery:
    """Fill year and mileage gaps of arriving listings with running means."""
    return gap_fill_batches(_typed_listing_stream(spark, source, max_files), table, state, checkpoint)


def value_listings(spark: SparkSession, source: str, model_path: str, table: str, checkpoint: str, max_files: int | None = None) -> StreamingQuery:
    """Value the listing files arriving under ``source`` with the price pipeline saved at
    ``model_path`` and append the estimates to ``table``, exactly once.

    A listing whose fuel type or gearbox the model has never seen gets no estimate.
    """
    model = PipelineModel.load(model_path)
    return append_rows(models.score(model, _typed_listing_stream(spark, source, max_files)), table, checkpoint)


def read_values(spark: SparkSession, table: str) -> DataFrame:
    """The estimates appended by ``value_listings`` so far."""
    return spark.read.schema("listing_id long, price int, prediction double, per_error double").parquet(table)


def running_valuation_metrics(spark: SparkSession, source: str, table: str, checkpoint: str, max_files: int | None = None) -> StreamingQuery:
    """Keep regression metrics per model version over arriving valuation files."""
    stream = parquet_stream(spark, source, VALUATIONS_SCHEMA, max_files)
    return publish_complete(valuation_metric_aggregate(stream), table, checkpoint)


def ingest_listing_csv(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    max_files: int | None = None,
    partition_columns: tuple[str, ...] = (),
    max_bytes: int = CSV_BATCH_BYTES,
) -> StreamingQuery:
    """Read CSV files arriving under ``source`` with the declared schema into ``table``.

    A micro-batch takes files up to ``max_bytes`` in all, so that thousands of small uploads
    don't need thousands of batches; ``max_files`` bounds it by their number instead.
    ``partition_columns`` names folder-level columns (``<name>=<value>`` folders)
    to carry along, such as the uploaded file's name.
    """
    schema = T.StructType(TEXT_LINE_SCHEMA.fields + [T.StructField(c, T.StringType()) for c in partition_columns])
    stream = text_stream(spark, source, schema, max_files, None if max_files else max_bytes)
    return csv_line_batches(stream, table, checkpoint, lambda lines: parse_listing_csv_text(lines.drop("file_block_start")))


def read_batches(spark: SparkSession, table: str) -> DataFrame:
    """All rows written by a per-batch job (the union of its batch folders)."""
    return spark.read.parquet(table).drop("batch_id")
