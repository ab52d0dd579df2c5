"""Uploaded listing files with a quarantine: faultless lines are loaded, faulty ones set aside.

Reading with a declared schema turns every field that is not of its type into NULL without
a word. Here each field is checked first, and a line that would lose a value, or whose
fields may have shifted, goes to a quarantine table with the reason.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabreg.sources.tables import LISTING_CSV_SCHEMA, parse_listing_csv_text, read_data_lines

# One field with the comma before it: quoted text, in which a quote is doubled, or no comma.
FIELD = r',("[^"]*+(?:""[^"]*+)*+"[^,]*+|[^,]*+)'
INTEGER = r"^-?[0-9]+$"
DECIMAL = r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)$"


def _reads(field: Column, data_type: T.DataType) -> Column:
    """Whether a non-empty field reads as its type; text always does."""
    if isinstance(data_type, T.IntegerType):
        return field.rlike(INTEGER) & field.try_cast("int").isNotNull()
    if isinstance(data_type, T.FloatType):
        return field.rlike(DECIMAL)
    return F.lit(True)


def check_lines(lines: DataFrame, schema: T.StructType = LISTING_CSV_SCHEMA) -> DataFrame:
    """Add ``n_fields``, ``bad_columns`` (those whose field doesn't read as its type, in the
    order of the schema) and ``faulty`` to CSV lines in ``line``.

    An empty or missing field reads as NULL and is no fault by itself.
    """
    split = lines.withColumn("_fields", F.regexp_extract_all(F.concat(F.lit(","), "line"), F.lit(FIELD), 1))
    bad = []
    for i, f in enumerate(schema.fields):
        field = F.translate(F.get("_fields", F.lit(i)), '"', "")
        bad.append(F.when((field != "") & ~_reads(field, f.dataType), F.lit(f.name)))
    checked = split.withColumns({"n_fields": F.size("_fields"), "bad_columns": F.array_compact(F.array(*bad))}).drop("_fields")
    return checked.withColumn("faulty", (F.col("n_fields") != len(schema)) | (F.size("bad_columns") > 0))


def load_uploads(spark: SparkSession, source: str, table: str, quarantine: str, extra: Sequence[T.StructField] = ()) -> None:
    """Read the files under ``source`` once and write two new Parquet tables: typed rows of the
    faultless lines to ``table``, and the faulty lines with their faults to ``quarantine``.

    Both carry ``source_path``, ``line_no`` and the ``extra`` columns from folder names. Every
    data line is in exactly one of them.
    """
    checked = check_lines(read_data_lines(spark, source, extra)).persist()
    parse_listing_csv_text(checked.where("not faulty").drop("n_fields", "bad_columns", "faulty"), "line").write.parquet(table)
    checked.where("faulty").drop("faulty").write.parquet(quarantine)
    checked.unpersist()


def upload_counts(loaded: DataFrame, quarantined: DataFrame, file: str = "source_path") -> DataFrame:
    """Loaded and quarantined lines per file."""
    both = loaded.select(file, F.lit(1).alias("ok")).unionAll(quarantined.select(file, F.lit(0).alias("ok")))
    return both.groupBy(file).agg(F.sum("ok").alias("loaded"), F.sum(1 - F.col("ok")).alias("quarantined"))
