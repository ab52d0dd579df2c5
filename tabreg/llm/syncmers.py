"""Document fingerprints from closed syncmers, in DataFrame expressions only.

A text is read as a row of short pieces. A run of ``K`` pieces is an anchor if the
smallest hash among its inner runs of ``S`` pieces lies at one of its edges. Whether a run
is an anchor depends on its own pieces alone, so texts that share a passage share its
anchors wherever it stands.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
# A word or number; in scripts without spaces each character, and any other sign, by itself.
PIECE = rf"(?:[A-Za-z0-9]|[\p{{L}}\p{{M}}\p{{N}}&&[^{UNSPACED}]])++|\S"
K, S = 5, 2
SURE = 2 * K - S - 1  # every text of so many pieces has an anchor
ANCHORS = 128


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), lambda v: body(v)), 1)


def syncmers(text: Column) -> Column:
    """Anchors of a text: an array of ``position`` (piece number, from 0) and ``hash``.

    A text of fewer than ``SURE`` pieces has every piece as an anchor; a NULL or blank one none.
    """
    pieces = F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PIECE), F.lit(0)), lambda p: F.xxhash64(p))

    def anchors(h: Column) -> Column:
        inner = F.transform(h, lambda x, i: F.xxhash64(*[x if j == 0 else F.get(h, i + j) for j in range(S)]))

        def at(m: Column) -> Column:
            def anchor(x: Column, i: Column) -> Column:
                last = F.get(m, i + K - S)
                lowest = F.least(x, last) <= F.least(*[F.get(m, i + j) for j in range(1, K - S)])
                return F.when((i <= F.size(h) - K) & lowest, F.struct(i.alias("position"), F.xxhash64(*[F.get(m, i + j) for j in range(0, K - S + 1)]).alias("hash")))

            return F.filter(F.transform(m, anchor), lambda a: a.isNotNull())

        short = F.transform(h, lambda x, i: F.struct(i.alias("position"), x.alias("hash")))
        return F.when(F.size(h) < SURE, short).otherwise(_let(inner, at))

    return _let(pieces, anchors)


def fingerprint(text: Column) -> Column:
    """The ``ANCHORS`` smallest distinct anchor hashes, 8 hexadecimal digits each.

    Equal texts have equal fingerprints; the size is bounded for any length of text."""
    short = F.transform(syncmers(text), lambda a: F.shiftrightunsigned(a["hash"], 32))
    lowest = F.slice(F.sort_array(F.array_distinct(short)), 1, ANCHORS)
    return F.array_join(F.transform(lowest, lambda h: F.lpad(F.lower(F.hex(h)), 8, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Share of anchors that two fingerprints have in common, from 0 to 1.

    The smallest hashes of both texts together are a random sample of all their anchors;
    the part found in both gives the Jaccard similarity ``j``, and ``2 j / (1 + j)`` is the
    shared part of texts of equal length. Two empty fingerprints are alike."""

    def hashes(x: Column) -> Column:
        return F.regexp_extract_all(x, F.lit(".{8}"), F.lit(0))

    def compared(pair: Column) -> Column:
        together = F.slice(F.sort_array(F.array_union(pair["a"], pair["b"])), 1, ANCHORS)
        shared = F.size(F.array_intersect(together, F.array_intersect(pair["a"], pair["b"])))
        return F.when(F.size(together) == 0, F.lit(1.0)).otherwise(2.0 * shared / (F.size(together) + shared))

    return F.when(a == b, F.lit(1.0)).otherwise(_let(F.struct(hashes(a).alias("a"), hashes(b).alias("b")), compared))


def with_next_row(rows: DataFrame, key: str, columns: list[str], per_partition: int = 4) -> DataFrame:
    """Add ``next_<column>`` from the row with the next larger ``key``; the last row gets the first.

    An existing column of that name is replaced. A missing key comes first, and rows that share a key follow each other by a hash of
    ``columns``. Rows are dealt into key ranges of about equal size between keys that a
    hash picks; the first rows of a range also go to the range before it, so no range needs
    another one and no task sees all rows.
    """
    spark = rows.sparkSession
    rows = rows.withColumn("_key", F.coalesce(F.col(key).cast("long"), F.lit(-(1 << 63)).cast("long")))
    known = rows.select("_key").agg(F.count("*").alias("n"), F.min("_key").alias("low")).first()
    ranges = per_partition * int(spark.conf.get("spark.sql.shuffle.partitions"))
    every = max(1, known["n"] // (8 * ranges))
    picked = rows.select("_key").where(F.pmod(F.xxhash64("_key"), F.lit(every)) == 0).distinct()
    low = sorted({r["_key"] for r in picked.collect()})[:: 8 if every > 1 else max(1, -(-known["n"] // ranges))]
    first = sorted({*low, *([known["low"]] if known["n"] else [0])})
    starts = F.array(*[F.lit(k).cast("long") for k in first])
    steps = F.array(*[F.lit(1 << b) for b in reversed(range(len(first).bit_length()))])
    number = F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.coalesce(F.get(starts, at + step - 1) <= F.col("_key"), F.lit(False)), at + step).otherwise(at))
    here = F.struct(F.col("_range").alias("range"), F.lit(False).alias("guest"))
    before = F.struct(F.when(F.col("_range") == 1, len(first)).otherwise(F.col("_range") - 1).alias("range"), F.lit(True).alias("guest"))
    places = F.when(F.get(starts, F.col("_range") - 1) == F.col("_key"), F.array(here, before)).otherwise(F.array(here))
    dealt = rows.withColumn("_range", number).withColumn("_at", F.explode(places))
    order = Window.partitionBy("_at.range").orderBy("_at.guest", "_key", F.xxhash64(*columns))
    dealt = dealt.withColumn("_next", F.lead(F.struct(*columns)).over(order)).where("not _at.guest")
    return dealt.select(*[c for c in rows.columns if c not in ("_key", *(f"next_{n}" for n in columns))], *[F.col(f"_next.{c}").alias(f"next_{c}") for c in columns])
