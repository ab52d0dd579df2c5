"""Table and file readers.

Tables are read with Spark's own readers so that column pruning and filter
pushdown reach the scan. CSV files are read with a declared schema, never with
schema inference, so that a malformed field becomes NULL instead of turning a
whole column into text.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The seven fields of an uploaded listing file, in file order, with their types.
LISTING_CSV_SCHEMA = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("price", T.IntegerType()),
        T.StructField("transmission", T.StringType()),
        T.StructField("mileage", T.IntegerType()),
        T.StructField("fuelType", T.StringType()),
        T.StructField("engineSize", T.FloatType()),
    ]
)


# The landed listing table as delivered (year is text, Transmission capitalised).
CAR_LISTINGS_SCHEMA = T.StructType(
    [
        T.StructField("listing_id", T.LongType()),
        T.StructField("model", T.StringType()),
        T.StructField("year", T.StringType()),
        T.StructField("price", T.IntegerType()),
        T.StructField("Transmission", T.StringType()),
        T.StructField("mileage", T.IntegerType()),
        T.StructField("fuelType", T.StringType()),
        T.StructField("engineSize", T.FloatType()),
        T.StructField("listed_at", T.TimestampNTZType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

# Price estimates issued by deployed models.
VALUATIONS_SCHEMA = T.StructType(
    [
        T.StructField("valuation_id", T.LongType()),
        T.StructField("listing_id", T.LongType()),
        T.StructField("model_version", T.StringType()),
        T.StructField("price", T.IntegerType()),
        T.StructField("prediction", T.DoubleType()),
        T.StructField("valued_at", T.TimestampNTZType()),
    ]
)

# Lines of a text file as read by Spark's text source.
TEXT_LINE_SCHEMA = T.StructType([T.StructField("value", T.StringType())])


def listing_csv_schema_ddl() -> str:
    """The declared CSV schema as a DDL string."""
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in LISTING_CSV_SCHEMA.fields)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def scan_table(spark: SparkSession, name_or_path: str) -> DataFrame:
    """Read a catalog table by name, or a Parquet table by path."""
    if "/" in name_or_path or name_or_path.endswith(".parquet"):
        return spark.read.parquet(name_or_path)
    return spark.table(name_or_path)


def scan_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV files that start with a header line, with a declared schema.

    Fields are matched by position; a field that does not parse as its type becomes
    NULL while the rest of the line is kept (PERMISSIVE mode). Quoted fields may hold
    commas. Blank lines give no row, a missing trailing field is NULL and extra
    fields are ignored. White space inside fields is kept.
    """
    return (
        spark.read.schema(schema)
        .option("header", "true")
        .option("enforceSchema", "true")
        .option("mode", "PERMISSIVE")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def read_listing_csv(spark: SparkSession, path: str, schema: T.StructType = LISTING_CSV_SCHEMA) -> DataFrame:
    """Uploaded listing files with the declared seven-field schema."""
    return scan_csv(spark, path, schema)


# A line the CSV reader skips: nothing but white space or control characters.
NON_BLANK = "[^\\x00-\\x20]"


def number_in_files(df: DataFrame, path: str, start: str, keep=None) -> DataFrame:
    """Number rows within their file, in read order, without a window per file.

    ``path`` and ``start`` name the file and the start offset of the split the row
    was read from. Rows of one split are numbered by a window over that split
    alone (a split is at most one input partition), and each split is offset by
    the rows of the file's earlier splits, taken from a small per-split table.
    A file holding a third of the data is therefore still numbered by many tasks.

    Adds ``_pos``, the 1-based position in the file; with a boolean column
    expression ``keep``, also ``_kept``, the 1-based ordinal among rows where
    ``keep`` holds (counted up to and including the row).
    """
    tagged = df.withColumn("_rid", F.monotonically_increasing_id())
    in_split = Window.partitionBy(path, start).orderBy("_rid")
    tagged = tagged.withColumn("_in_split", F.row_number().over(in_split))
    counts = [F.count(F.lit(1)).alias("_n")]
    if keep is not None:
        tagged = tagged.withColumn("_keep", keep.cast("long"))
        tagged = tagged.withColumn(
            "_kept_in_split", F.sum("_keep").over(in_split.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        )
        counts.append(F.sum("_keep").alias("_k"))
    splits = tagged.groupBy(path, start).agg(*counts)
    earlier = Window.partitionBy(path).orderBy(start).rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_n_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    if keep is not None:
        splits = splits.withColumn("_k_before", F.coalesce(F.sum("_k").over(earlier), F.lit(0)))
    out = tagged.join(splits, [path, start])
    out = out.withColumn("_pos", (F.col("_n_before") + F.col("_in_split")).cast("bigint"))
    if keep is not None:
        out = out.withColumn("_kept", (F.col("_k_before") + F.col("_kept_in_split")).cast("bigint"))
    return out.drop("_rid", "_in_split", "_keep", "_kept_in_split", "_n", "_k", "_n_before", "_k_before")


def read_data_lines(spark: SparkSession, path: str, extra: Sequence[T.StructField] = ()) -> DataFrame:
    """The data lines of text files with a header line: ``source_path``, the 1-based
    ``line_no``, ``line`` without a closing carriage return, and the ``extra`` columns that
    folder names such as ``file_name=...`` give. Blank lines and headers have no row."""
    schema = T.StructType([*TEXT_LINE_SCHEMA.fields, *extra])
    # Only a line feed ends a line here, so that line numbers are those of the file.
    lines = spark.read.schema(schema).option("lineSep", "\n").text(path)
    lines = lines.select("*", F.col("_metadata.file_path").alias("source_path"), F.col("_metadata.file_block_start").alias("_start"))
    data = F.col("value").rlike(NON_BLANK)
    numbered = number_in_files(lines, "source_path", "_start", keep=data).where(data & (F.col("_kept") > 1))
    return numbered.select("source_path", F.col("_pos").alias("line_no"), F.regexp_replace("value", "\r$", "").alias("line"), *[f.name for f in extra])


def read_listing_csv_lines(spark: SparkSession, path: str, schema: T.StructType = LISTING_CSV_SCHEMA) -> DataFrame:
    """``read_listing_csv`` plus ``source_path`` and the 1-based ``line_no`` of every row.

    The CSV reader does not report line numbers, so the files are read once as lines, which
    are numbered and parsed by the CSV reader's rules. Fields of ``schema`` beyond the
    declared ones are columns that folder names give.
    """
    extra = [f for f in schema.fields if f.name not in LISTING_CSV_SCHEMA.fieldNames()]
    parsed = parse_listing_csv_text(read_data_lines(spark, path, extra), "line")
    return parsed.select("source_path", "line_no", *LISTING_CSV_SCHEMA.fieldNames(), *[f.name for f in extra])


def parse_listing_csv_text(df: DataFrame, value: str = "value", schema: T.StructType = LISTING_CSV_SCHEMA) -> DataFrame:
    """Parse one CSV line per row with the declared schema, by the same rules as
    ``read_listing_csv``: unparseable or empty fields are NULL, the other fields of
    the line are kept, missing trailing fields are NULL and extra ones ignored."""
    options = {"mode": "PERMISSIVE", "quote": '"', "escape": '"'}
    parsed = F.from_csv(F.col(value), listing_csv_schema_ddl(), options)
    return df.withColumn("_rec", parsed).select(*[c for c in df.columns if c != value], *[F.col(f"_rec.{n}").alias(n) for n in schema.fieldNames()])
