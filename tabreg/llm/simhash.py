"""SimHash fingerprints and near-duplicate groups by multi-index hashing.

Each 64-bit fingerprint is cut into segments. Two fingerprints within the maximum
distance differ by at most ``distance // segments`` bits in one segment, so every
fingerprint looks up the small Hamming ball around each of its segment values in the
table of all segment values, and the complete distance of each match is verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabreg.llm.components import connected_components, spanning_roots
from tabreg.session import work_dir

BITS = 64
TILE = 2048  # fingerprints of one segment value compared by one task
SMALL = 256  # pairs up to which a segment value's links are listed one by one
BROADCAST_KEYS = 100_000


def simhash(text: str | None, shingle_words: int = 4) -> int:
    """The SimHash of a text's word shingles, repeats included.

    ASCII letters are lower-cased and words split at ASCII white space. A text with
    fewer words is one shingle; a text without words (or NULL) has fingerprint 0. A bit
    is set if it is set in over half of the shingles' XXH64 hashes (seed 42).
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined, size = b" ".join(words), min(shingle_words, len(words))
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[: len(words) - size]]).tolist()
    ends = (ends[size - 1 :] - 1).tolist()
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts, ends)], dtype=">u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for i in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """``simhash`` as a column of signed 64-bit integers."""

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, shingle_words) for t in texts], dtype=np.uint64).view(np.int64))

    return hashed(text)


def _segments(count: int) -> list[tuple[int, int]]:
    """Lowest bit and width of each segment."""
    edges = [BITS * i // count for i in range(count + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _ball(width: int, radius: int) -> list[int]:
    """All masks of ``width`` bits with 1 to ``radius`` set bits."""
    return [sum(1 << b for b in bits) for r in range(1, radius + 1) for bits in combinations(range(width), r)]


def near_links(prints: DataFrame, distance: int = 4, segments: int = 3, tile: int = TILE) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints within ``distance`` bits.

    ``prints`` has one column of distinct signed 64-bit fingerprints. Small groups give
    every link, large ones a spanning set, so the output stays in proportion to the
    input. Values shared by more than ``tile`` fingerprints are dealt to several tasks.
    """
    prints = prints.select(F.col(prints.columns[0]).alias("print"))
    radius = distance // segments
    own, around = [], []
    for number, (low, width) in enumerate(_segments(segments)):
        value = F.shiftrightunsigned("print", low).bitwiseAND(F.lit((1 << width) - 1))
        key = value.bitwiseOR(F.lit(number << 58)) if width < 58 else value
        own.append(key)
        around += [key.bitwiseXOR(F.lit(mask)) for mask in _ball(width, radius)]
    table = prints.select("print", F.explode(F.array(*own)).alias("key"))
    heavy = table.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") > tile)
    rows = table.select("key", "print", F.lit(True).alias("stored"))
    if radius:
        looked_up = prints.select("print", F.explode(F.array(*around)).alias("key"))
        rows = rows.unionByName(looked_up.select("key", "print", F.lit(False).alias("stored")))
    rows = _deal(rows, heavy, segments, radius, tile)
    rows = rows.repartition("key", "i", "j").sortWithinPartitions("key", "i", "j")
    return rows.mapInArrow(lambda batches: _compare(batches, distance), "a long, b long")


def _deal(rows: DataFrame, heavy: DataFrame, segments: int, radius: int, tile: int) -> DataFrame:
    """Add the tile pair ``i, j`` in which a row is compared; ``left`` marks the stored side.

    Fingerprints of a heavy value, and those that look it up, are dealt over a grid of
    tiles; every stored tile meets every other tile of the same value once.
    """
    masks = {n: [0, *_ball(width, radius)] for n, (_, width) in enumerate(_segments(segments))}
    reached = F.element_at(F.array(*[F.array(*[F.lit(m).cast("long") for m in masks[n]]) for n in masks]), F.shiftrightunsigned("key", 58).cast("int") + 1)
    near = heavy.select("key", "n", F.explode(reached).alias("mask"))
    near = near.select(F.col("key").bitwiseXOR(F.col("mask")).alias("key"), F.when(F.col("mask") == 0, F.col("n")).otherwise(0).alias("stored_n"), "n")
    grid = near.groupBy("key").agg(F.ceil(F.greatest(F.sum("stored_n"), F.lit(1)) / tile).alias("across"), F.ceil(F.sum("n") / tile).alias("down"))
    work_dir(rows.sparkSession)
    grid = grid.checkpoint()
    known = grid.limit(BROADCAST_KEYS + 1).count()
    if known:
        rows = rows.join(F.broadcast(grid) if known <= BROADCAST_KEYS else grid, "key", "left")
    else:
        rows = rows.withColumns({"across": F.lit(None).cast("long"), "down": F.lit(None).cast("long")})
    across, down = F.coalesce("across", F.lit(1)), F.coalesce("down", F.lit(1))
    spot = F.xxhash64("print", F.lit(7))
    one = F.array(F.struct(F.lit(True).alias("left"), F.lit(0).cast("long").alias("i"), F.lit(0).cast("long").alias("j")))
    as_left = F.transform(F.sequence(F.lit(0).cast("long"), down - 1), lambda j: F.struct(F.lit(True).alias("left"), F.pmod(spot, across).alias("i"), j.alias("j")))
    as_right = F.transform(F.sequence(F.lit(0).cast("long"), across - 1), lambda i: F.struct(F.lit(False).alias("left"), i.alias("i"), F.pmod(spot, down).alias("j")))
    places = F.when(F.col("across").isNull(), F.when(F.col("stored"), one).otherwise(as_right)).otherwise(F.when(F.col("stored"), F.concat(as_left, as_right)).otherwise(as_right))
    return rows.select("key", "print", F.explode(places).alias("at")).select("key", "at.i", "at.j", "at.left", "print")


def _compare(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """Compare the fingerprints of each run of equal ``key, i, j``; runs may span batches."""
    kept = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        now = [table.column(c).to_numpy() for c in ("key", "i", "j", "left", "print")]
        now = now if kept is None else [np.concatenate(x) for x in zip(kept, now)]
        new = np.flatnonzero((now[0][1:] != now[0][:-1]) | (now[1][1:] != now[1][:-1]) | (now[2][1:] != now[2][:-1])) + 1
        last = int(new[-1]) if len(new) else 0
        kept = [x[last:] for x in now]
        if last:
            yield from _links([x[:last] for x in now], np.concatenate([[0], new[:-1]]), distance)
    if kept is not None and len(kept[0]):
        yield from _links(kept, np.zeros(1, dtype=np.int64), distance)


def _links(rows: list[np.ndarray], starts: np.ndarray, distance: int) -> Iterator[pa.RecordBatch]:
    prints, left = rows[4].view(np.uint64), rows[3].astype(bool)
    sizes = np.diff(np.append(starts, len(prints)))
    stored = np.add.reduceat(left, starts, dtype=np.int64)
    a, b = [np.zeros(0, dtype=np.uint64)], [np.zeros(0, dtype=np.uint64)]
    work = stored * sizes
    small = (sizes > 1) & (stored > 0) & (work <= SMALL)
    run = np.repeat(np.arange(len(starts)), sizes)
    first = np.flatnonzero(left & small[run])
    reach = sizes[run[first]]
    x = np.repeat(first, reach)
    y = np.arange(len(x)) - np.repeat(np.cumsum(reach) - reach, reach) + np.repeat(starts[run[first]], reach)
    near = (prints[x] != prints[y]) & (np.bitwise_count(prints[x] ^ prints[y]) <= distance)
    a.append(prints[x[near]])
    b.append(prints[y[near]])
    for k in np.flatnonzero((stored > 0) & (work > SMALL)):
        here = slice(starts[k], starts[k] + sizes[k])
        mine, other = np.unique(prints[here][left[here]]), np.unique(prints[here])
        root, hung = spanning_roots(np.bitwise_count(mine[:, None] ^ other[None, :]) <= distance)
        a += [mine, other[hung >= 0]]
        b += [mine[root], mine[hung[hung >= 0]]]
    a, b = np.concatenate(a), np.concatenate(b)
    real = a != b
    yield pa.RecordBatch.from_arrays([pa.array(a[real].view(np.int64)), pa.array(b[real].view(np.int64))], names=["a", "b"])


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, distance: int = 4, segments: int = 3) -> DataFrame:
    """Near-duplicate groups: ``id_col, fingerprint, component_id`` for every row of ``docs``.

    Texts are linked if their fingerprints differ in at most ``distance`` bits; texts
    without words share fingerprint 0 and are linked like any other. ``component_id``
    is the smallest id reachable by links. Rows that repeat an id keep a row each; a
    group whose ids are all NULL has component NULL. Equal fingerprints are merged
    before anything is compared, so copies cost one row however many there are.
    """
    work_dir(docs.sparkSession)
    prints = docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle_words).alias("print")).checkpoint()
    distinct = prints.groupBy("print").agg(F.min("id").alias("first"))
    groups = connected_components(near_links(distinct.select("print"), distance, segments))
    member = distinct.join(groups, distinct["print"] == groups["node"], "left").select("print", "first", F.coalesce("component", "print").alias("component"))
    smallest = member.groupBy("component").agg(F.min("first").alias("component_id"))
    named = member.join(smallest, "component").select("print", "component_id")
    found = prints.join(named, "print")
    return found.select(F.col("id").alias(id_col), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
