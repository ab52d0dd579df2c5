"""Repeatable train/test splits and validation folds from a seeded hash of a key.

``randomSplit`` depends on partitioning and column order, so the same seed can
select different rows in two runs. Hashing the key makes the side of every row a
pure function of its key: stable under repartitioning, and copies of a row (which
share the key) always land on the same side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabreg.functions.columns import hash_bucket


def with_split(df: DataFrame, key: str, seed: int = 12345, test_share: int = 25, buckets: int = 100) -> DataFrame:
    """Add ``bucket`` and ``split`` ('train' or 'test') to every row."""
    bucket = hash_bucket(key, seed, buckets)
    return df.withColumn("bucket", bucket).withColumn(
        "split", F.when(F.col("bucket") >= F.lit(buckets - test_share), F.lit("test")).otherwise(F.lit("train"))
    )


def split_assignments(df: DataFrame, key: str, seed: int = 12345, test_share: int = 25) -> DataFrame:
    """One row per distinct key with its bucket and side."""
    return with_split(df.select(key).distinct(), key, seed, test_share).select(key, "bucket", "split")


def train_test_split(df: DataFrame, key: str, seed: int = 12345, test_share: int = 25) -> tuple[DataFrame, DataFrame]:
    """The training and test rows of ``df``; together they hold every row once."""
    tagged = with_split(df, key, seed, test_share)
    train = tagged.where(F.col("split") == "train").drop("bucket", "split")
    test = tagged.where(F.col("split") == "test").drop("bucket", "split")
    return train, test


def with_folds(df: DataFrame, key: str, folds: int = 5, seed: int = 12345, name: str = "fold") -> DataFrame:
    """Add an integer fold in ``[0, folds)`` from a hash salted differently from the split."""
    return df.withColumn(name, hash_bucket(key, f"{seed}:fold", folds))


def cache_splits(*frames: DataFrame) -> tuple[DataFrame, ...]:
    """Keep splits in memory (spilling to disk) for repeated fits; call ``unpersist``
    on them when done."""
    return tuple(f.persist() for f in frames)
