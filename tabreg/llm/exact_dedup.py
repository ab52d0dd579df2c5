"""Exact duplicates: frequent digests are settled by broadcast, the others by a shuffle.

A Misra-Gries summary of each partition counts digests with a fixed number of counters.
Together the summaries name every digest that a noticeable share of the rows holds, and
never more digests than there are counters. For these few, exact sizes and winners are
counted and broadcast, so a text with a billion copies never meets in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tabreg.llm.tables import written

COUNTERS = 4096  # digests of over 2 / 4097 of all rows are certain to be found


def text_digest(text: Column | str) -> Column:
    """SHA-256 of a text; NULL counts as the empty text."""
    text = F.col(text) if isinstance(text, str) else text
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256))


def misra_gries(counters: int):
    """Summarise a partition's ``digest`` column: at most ``counters`` digests, each counted
    too low by at most the partition's rows / (counters + 1)."""

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = pd.Series(dtype="int64")
        for batch in batches:
            counts = counts.add(batch["digest"].value_counts(), fill_value=0)
            if len(counts) > counters:
                cut = np.partition(counts.to_numpy(), -counters - 1)[-counters - 1]
                counts = counts[counts > cut] - cut
        yield pd.DataFrame({"digest": counts.index, "n": counts.to_numpy().astype("int64")})

    return summarise


def frequent_digests(rows: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """At most ``counters`` digests, among them each that over 2 / (counters + 1) of the rows hold.

    Summed over partitions, a count is too low by at most rows / (counters + 1). Digests whose
    sum exceeds this amount are returned; as all sums together can't exceed the number of
    rows, there are no more of them than counters.
    """
    found = rows.select("digest").mapInPandas(misra_gries(counters), "digest binary, n long")
    return found.groupBy("digest").agg(F.sum("n").alias("n")).where(F.col("n") * (counters + 1) > rows.count()).select("digest")


def _frequent_winners(rows: DataFrame, counters: int) -> DataFrame:
    """``digest, winner, group_size`` of the frequent digests, counted exactly; ``rows`` holds ``digest`` and ``own``."""
    frequent = frequent_digests(rows, counters)
    exact = rows.join(F.broadcast(frequent), "digest").groupBy("digest").agg(F.max("own").alias("winner"), F.count("*").alias("group_size"))
    return written(exact, "frequent-texts")


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", counters: int = COUNTERS) -> DataFrame:
    """The group of equal texts of every row: ``id_col, keep_id, group_size, kept, digest``.

    Texts are equal if all their bytes are. The row with the largest id stays; of rows that
    repeat an id, one does, and a row without an id stays only where no equal text has one.
    """
    own = F.struct(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"))
    rows = written(docs.select(text_digest(text_col).alias("digest"), own.alias("own")), "text-digests")
    tagged = rows.join(F.broadcast(_frequent_winners(rows, counters)), "digest", "left")
    equal = Window.partitionBy("digest")
    rest = tagged.where("winner is null").withColumns({"winner": F.max("own").over(equal), "group_size": F.count("*").over(equal)})
    grouped = tagged.where("winner is not null").unionByName(rest)
    return grouped.select(F.col("own.id").alias(id_col), F.col("winner.id").alias("keep_id"), "group_size", (F.col("own.row") == F.col("winner.row")).alias("kept"), "digest")


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", counters: int = COUNTERS) -> DataFrame:
    """The rows of ``docs``, all columns included, without those that ``exact_groups`` drops.

    Copies of frequent texts are removed before any text is shuffled.
    """
    rows = docs.select(F.struct("*").alias("doc"), text_digest(text_col).alias("digest"), F.struct(F.col(id_col).alias("id")).alias("own"))
    winners = _frequent_winners(rows.select("digest", "own"), counters)
    left = rows.join(F.broadcast(winners), "digest", "left").where("winner is null or own = winner")
    return left.groupBy("digest").agg(F.max_by("doc", "own").alias("doc")).select("doc.*")
