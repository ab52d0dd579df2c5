"""Streaming readers over folders where files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def parquet_stream(spark: SparkSession, source: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """New Parquet files under ``source`` as a stream, with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def text_stream(
    spark: SparkSession, source: str, schema: T.StructType, max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None
) -> DataFrame:
    """New text files under ``source`` as a stream of lines with their file path and
    split offset, so lines can be numbered within their file. A micro-batch is bounded by
    its files or by their size, not by both."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    df = reader.text(source)
    return df.select("*", "_metadata.file_path", "_metadata.file_block_start")
