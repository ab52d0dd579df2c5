"""Vector code compression: each part of a vector becomes the index of a codebook entry.

Codebooks are refined in rounds of nearest-entry assignment and averaging. Most parts keep
their entry from one round to the next, and bounds prove it without a search: a part
remembers its distance to the second nearest entry and the round of that search. All
codebooks are kept, so the bound is lowered by the distance between an entry's places then
and now, which is never more than the sum of its moves in between. Only parts whose bound
fails are compared with all entries again.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabreg.llm.tables import list_column, matrix, whole_vectors, written


@dataclass
class CompressedVectors:
    """``rows`` holds ``id_col``, the columns kept, ``codes`` (an entry index per part) and
    ``error`` (squared distance to the entries, over all parts); ``codebooks`` holds the whole
    numbers of all entries by part, entry and position."""

    rows: DataFrame
    codebooks: np.ndarray


def farthest_other_move(old: np.ndarray, new: np.ndarray) -> np.ndarray:
    """For each part and entry, how far any other entry of the part lies from its old place."""
    moved = np.linalg.norm((new - old).astype(np.float64), axis=2)
    order = np.sort(np.concatenate([np.full((len(moved), 1), -np.inf), moved], axis=1), axis=1)
    return np.where(moved == order[:, -1:], order[:, -2:-1], order[:, -1:])


def nearest_entries(x: np.ndarray, history: list[np.ndarray], codes=None, second=None, stamp=None):
    """Assign parts ``x`` (vectors x parts x width) to the newest codebook of ``history``.

    ``codes``, ``second`` and ``stamp`` are results of an earlier call: the entry of each part,
    a lower bound on its distance to every other entry, and the index in ``history`` of the
    codebook that this bound was measured with. Returns them anew, followed by the squared
    distances and the number of parts that were compared with all entries.
    """
    now, book = len(history) - 1, history[-1]
    parts = np.arange(len(book))
    if codes is None:
        codes, stamp = np.zeros(x.shape[:2], dtype=np.int32), np.zeros(x.shape[:2], dtype=np.int32)
        second = np.full(x.shape[:2], -np.inf, dtype=np.float32)
        own = np.zeros(x.shape[:2], dtype=np.int64)
        search = np.ones(x.shape[:2], dtype=bool)
    else:
        codes, second, stamp = codes.copy(), second.copy(), stamp.copy()
        own = ((x - book[parts, codes]) ** 2).sum(axis=2)
        moved = np.stack([farthest_other_move(old, book) for old in history])
        search = np.sqrt(own) * (1 + 1e-9) + 1e-6 >= second - moved[stamp, parts, codes]
    for p in parts:
        rows = np.flatnonzero(search[:, p])
        distances = ((x[rows, p, None, :] - book[p]) ** 2).sum(axis=2)
        codes[rows, p] = distances.argmin(axis=1)
        own[rows, p] = distances.min(axis=1)
        if book.shape[1] > 1:
            # Rounded down, since it is stored in single precision.
            second[rows, p] = np.sqrt(np.partition(distances, 1, axis=1)[:, 1]) * (1 - 1e-6)
        else:
            second[rows, p] = np.inf
        stamp[rows, p] = now
    return codes, second, stamp, own, int(search.sum())


def _assign(history: list[np.ndarray]):
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shape = history[0].shape
        for batch in batches:
            for at in range(0, batch.num_rows, 2048):
                rows = batch.slice(at, 2048)
                x = matrix(rows, "x", "int64").reshape(-1, shape[0], shape[2])
                known = [matrix(rows, c, t) for c, t in (("codes", "int32"), ("second", "float32"), ("stamp", "int32"))] if len(history) > 1 else []
                codes, second, stamp, own, _ = nearest_entries(x, history, *known)
                columns = [rows.column("of"), rows.column("x"), *map(list_column, (codes, second, stamp)), pa.array(own.sum(axis=1))]
                yield pa.RecordBatch.from_arrays(columns, ["of", "x", "codes", "second", "stamp", "error"])

    return assign


def _part_sums(shape: tuple[int, int, int]):
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums = np.zeros(shape[:2], dtype=np.int64), np.zeros(shape, dtype=np.int64)
        parts = np.arange(shape[0])
        for batch in batches:
            codes = matrix(batch, "codes", "int64")
            np.add.at(n, (parts, codes), 1)
            np.add.at(sums, (parts, codes), matrix(batch, "x", "int64").reshape(-1, shape[0], shape[2]))
        part, entry = np.nonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(entry), pa.array(n[part, entry]), list_column(sums[part, entry].reshape(-1, shape[2]))], ["part", "entry", "n", "sums"])

    return add_up


def _averaged(coded: DataFrame, book: np.ndarray) -> np.ndarray:
    """Each entry replaced by the mean of its parts, rounded down; unused entries stay."""
    sums = coded.select("x", "codes").mapInArrow(_part_sums(book.shape), "part long, entry long, n long, sums array<long>")
    totals = sums.groupBy("part", "entry").agg(F.sum("n").alias("n"), *[F.sum(F.col("sums")[d]).alias(f"s{d}") for d in range(book.shape[2])])
    book = book.copy()
    for r in totals.collect():  # one row per entry of the codebooks
        book[r["part"], r["entry"]] = [r[f"s{d}"] // r["n"] for d in range(book.shape[2])]
    return book


def compress_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", keep: tuple[str, ...] = (), parts: int = 16, entries: int = 64, rounds: int = 2) -> CompressedVectors:
    """Compress vectors to one codebook index per part.

    Components become ``floor(256 * c)``. The codebooks start with the ``entries`` vectors of
    the smallest ids (fewer if there are fewer vectors); ties go to the lower index. Vectors
    that ``whole_vectors`` leaves out have no row; repeated rows are coded each. The length of
    the vectors must be a multiple of ``parts``.
    """
    of = F.struct(F.col(id_col).alias("id"), *[F.col(c).alias(f"keep_{i}") for i, c in enumerate(keep)])
    rows = written(whole_vectors(vectors, vector_col, of), "whole-vectors")
    first = rows.orderBy(F.col("of.id").asc_nulls_last(), "x").limit(entries).collect()
    width = len(first[0]["x"]) if first else parts
    if width % parts:
        raise ValueError(f"vectors of {width} components can't be cut into {parts} equal parts")
    history = [np.array([r["x"] for r in first], dtype=np.int64).reshape(-1, parts, width // parts).transpose(1, 0, 2)]
    schema = T.StructType([*rows.schema, *T.StructType.fromDDL("codes array<int>, second array<float>, stamp array<int>, error long")])
    if first:
        coded = written(rows.mapInArrow(_assign(history), schema), "vector-codes")
        for _ in range(rounds):
            history = [*history, _averaged(coded, history[-1])]
            coded = written(coded.mapInArrow(_assign(history), schema), "vector-codes")
    else:
        coded = rows.sparkSession.createDataFrame([], schema)
    named = [F.col("of.id").alias(id_col), *[F.col(f"of.keep_{i}").alias(c) for i, c in enumerate(keep)]]
    return CompressedVectors(coded.select(*named, "codes", "error"), history[-1])


def restore_vectors(compressed: CompressedVectors) -> DataFrame:
    """``compressed.rows`` with the vectors that the codes stand for, in ``restored``."""
    book = compressed.codebooks / 256

    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = book[np.arange(len(book)), matrix(batch, "codes", "int64")]
            yield batch.append_column("restored", list_column(entries.reshape(batch.num_rows, -1)))

    schema = T.StructType([*compressed.rows.schema, T.StructField("restored", T.ArrayType(T.DoubleType()))])
    return compressed.rows.mapInArrow(restore, schema)
