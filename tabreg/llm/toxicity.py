"""Toxicity scores from a linear classifier over character n-grams.

A text is the set of its hashed character n-grams. Every n-gram is scaled by the
naive Bayes log-count ratio between toxic and clean training texts, so n-grams that
both classes share weigh almost nothing, and a logistic regression is fitted on the
scaled features. Scoring needs one pass and a model of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SIZES = (4, 5)
BITS = 22
COUNT_BLOCKS = 64  # parts in which the tasks' counts are added up
BLOCK = 1 << 18  # characters hashed at a time, so that one huge text needs little memory

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def ngram_slots(text: str | None) -> Iterator[np.ndarray]:
    """Hash slots of all character n-grams of the whole lower-cased text, block by block."""
    codes = np.frombuffer(f" {text or ''} ".lower().encode("utf-32-le", "replace"), dtype=np.uint32)
    for start in range(0, len(codes), BLOCK):
        part = codes[start : start + BLOCK + max(SIZES) - 1].astype(np.uint64)
        mixed = np.zeros(len(part), dtype=np.uint64)
        for n in range(1, min(max(SIZES), len(part)) + 1):
            mixed = mixed[: len(part) - n + 1] * _MULTIPLIER + part[n - 1 :] + np.uint64(1)
            if n in SIZES:
                yield ((mixed ^ (mixed >> np.uint64(32))) * _MULTIPLIER) >> np.uint64(64 - BITS)


def ngram_set(text: str | None) -> np.ndarray:
    """The distinct slots of a text in ascending order."""
    slots = [np.unique(s) for s in ngram_slots(text)]
    return np.unique(np.concatenate(slots)).astype(np.int64) if slots else np.zeros(0, dtype=np.int64)


@dataclass(frozen=True)
class ToxicityModel:
    """``feature`` numbers each hash slot (0: unused); ``weights`` holds each feature's
    log-count ratio times its coefficient, with 0 at position 0."""

    feature: np.ndarray
    weights: np.ndarray
    intercept: float

    def margin(self, text: str | None) -> float:
        seen = np.zeros(len(self.weights), dtype=bool)
        for slots in ngram_slots(text):
            seen[self.feature[slots]] = True
        return float(self.weights[seen].sum()) + self.intercept

    def score(self, text: Column | str) -> Column:
        """Probability between 0 and 1 that a text is toxic; NULL counts as empty."""
        shared = SparkSession.getActiveSession().sparkContext.broadcast(self)

        @F.pandas_udf("double")
        def probability(texts: pd.Series) -> pd.Series:
            margins = np.array([shared.value.margin(t) for t in texts], dtype=np.float64)
            return pd.Series(1.0 / (1.0 + np.exp(-np.clip(margins, -500, 500))))

        return probability(text)


def _count_slots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Texts per slot and label of one task, as a few packed blocks rather than a row per slot."""
    found = np.zeros((2, 1 << BITS), dtype=np.int32)
    for batch in batches:
        for label, text in zip(batch["label"], batch["text"]):
            found[label, ngram_set(text)] += 1
    pack = zstandard.ZstdCompressor(level=1)
    for block, part in enumerate(np.split(found, COUNT_BLOCKS, axis=1)):
        yield pd.DataFrame({"block": [block], "counts": [pack.compress(part.tobytes())]})


def _frequent_slots(min_texts: int):
    """Add up the tasks' counts of one block; slots in fewer than ``min_texts`` texts are left out."""

    def add_up(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(zstandard.decompress(c), dtype=np.int32).astype(np.int64) for c in rows["counts"])
        clean, toxic = total.reshape(2, -1)
        slot = np.flatnonzero(clean + toxic >= min_texts)
        return pd.DataFrame({"slot": slot + key[0] * len(clean), "clean": clean[slot], "toxic": toxic[slot]})

    return add_up


def fit_toxicity(
    labelled: DataFrame,
    text: str = "text",
    label: str = "toxic",
    max_rows_per_class: int = 2500,
    min_texts: int = 5,
    regularisation: float = 1e-4,
    max_iterations: int = 30,
    l1_share: float = 1.0,
) -> ToxicityModel:
    """Fit the classifier on rows labelled 0 or 1; rows with another or no label are left out.

    About ``max_rows_per_class`` rows of each label are used, chosen by a hash of the
    text and weighted so that the classes keep their real proportions; n-grams in fewer
    than ``min_texts`` of them are not features. With one class only, every text
    scores near that class; without rows, near 0.
    """
    rows = labelled.where(F.col(label).isin(0, 1)).select(F.coalesce(F.col(text), F.lit("")).alias("text"), F.col(label).cast("int").alias("label"))
    counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(counts) < 2:
        return ToxicityModel(np.zeros(1 << BITS, dtype=np.int32), np.zeros(1), 20.0 if 1 in counts else -20.0)
    rate = {k: min(1.0, max_rows_per_class / n) for k, n in counts.items()}
    chosen = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < F.when(F.col("label") == 1, rate[1]).otherwise(rate[0]) * 1_000_000
    spark = labelled.sparkSession
    sample = rows.where(chosen).repartition(2 * spark.sparkContext.defaultParallelism, F.xxhash64("text")).persist()

    blocks = sample.mapInPandas(_count_slots, "block int, counts binary").groupBy("block")
    seen = blocks.applyInPandas(_frequent_slots(min_texts), "slot long, clean long, toxic long").orderBy("slot").toPandas()  # at most one row per slot
    used = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    if seen.empty or len(used) < 2:
        sample.unpersist()
        return ToxicityModel(np.zeros(1 << BITS, dtype=np.int32), np.zeros(1), float(np.log(counts[1] / counts[0])))
    ratio = np.log((seen["toxic"] + 1) / (used[1] + 2)) - np.log((seen["clean"] + 1) / (used[0] + 2))
    scale = np.concatenate([[0.0], ratio])
    feature = np.zeros(1 << BITS, dtype=np.int32)
    feature[seen["slot"]] = np.arange(1, len(scale))

    shared = spark.sparkContext.broadcast((feature, scale))

    def scaled(text: str) -> SparseVector:
        feature, scale = shared.value
        kept = feature[ngram_set(text)]
        kept = np.sort(kept[kept > 0])
        return SparseVector(len(scale), kept, scale[kept])

    weight = F.when(F.col("label") == 1, 1 / rate[1]).otherwise(1 / rate[0])
    train = sample.select(F.col("label").cast("double").alias("label"), F.udf(scaled, VectorUDT())("text").alias("features"), weight.alias("weight"))
    fitted = LogisticRegression(regParam=regularisation, elasticNetParam=l1_share, maxIter=max_iterations, standardization=False, weightCol="weight").fit(train)
    sample.unpersist()
    shared.unpersist()
    return ToxicityModel(feature, fitted.coefficients.toArray() * scale, float(fitted.intercept))
