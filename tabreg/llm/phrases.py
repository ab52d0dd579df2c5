"""Repeated passages inside and across documents, found with phrase automata.

1. Every document selects short phrases by content alone (the smallest hash of each
   window), so two equal windows always select the same phrase. A count over all
   documents confirms which phrases recur.
2. Documents are dealt into blocks. Each task compiles the recurring phrases of its
   block into an Aho-Corasick automaton and streams the block's whole texts through
   it. A window can only be a repeated one if the phrase it selects is found there.
3. These windows are grouped by a 96-bit hash, and the earliest document that holds a
   window keeps it.

Only hashes, ids and compressed texts are shuffled, in proportion to the input, and
frequent phrases are combined before every shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabreg.session import work_dir

PHRASE_WORDS = 8
BLOCK_TEXTS = 16  # texts that share one automaton; its steps slow down with the phrases it holds

_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_BASE = 0x9E3779B97F4A7C15
_BYTE_CODES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * _MIX[0]
    x = (x ^ (x >> np.uint64(27))) * _MIX[1]
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, as far as texts need them."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def __call__(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        while len(self.up) < n:
            size = len(self.up)
            self.up = np.concatenate([self.up, self.up * np.uint64(pow(_BASE, size, 1 << 64))])
            self.down = np.concatenate([self.down, self.down * np.uint64(pow(_BASE, -size, 1 << 64))])
        return self.up, self.down


_powers = _Powers()


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word, computed for all words of a text at once."""
    if not words:
        return np.zeros(0, dtype=np.uint64)
    joined = b"".join(words)
    ends = np.cumsum([len(w) for w in words])
    starts = np.concatenate([[0], ends[:-1]])
    up, down = _powers(len(joined) + 1)
    total = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(_BYTE_CODES[np.frombuffer(joined, dtype=np.uint8)] * up[: len(joined)], dtype=np.uint64)])
    return _mixed((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def sequence_hashes(words: np.ndarray, size: int, salt: int = 0) -> np.ndarray:
    """Hashes of all runs of ``size`` consecutive words."""
    count = max(0, len(words) - size + 1)
    words = _mixed(words + np.uint64(salt))
    out = np.zeros(count, dtype=np.uint64)
    for j in range(size if count else 0):
        out = out * np.uint64(_BASE) + words[j : j + count]
    return _mixed(out)


def _sliding(x: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """Minimum or maximum of each run of ``size`` neighbours, by doubling."""
    reach = 1
    while 2 * reach <= size:
        x = pick(x[:-reach], x[reach:])
        reach *= 2
    return pick(x[: len(x) - size + reach], x[size - reach :]) if reach < size else x


def selected_phrases(phrases: np.ndarray, around: int) -> np.ndarray:
    """Positions of the phrases with the smallest hash of some window of ``around`` phrases."""
    if len(phrases) < around:
        return np.zeros(0, dtype=np.int64)
    edge = np.zeros(around - 1, dtype=np.uint64)
    lowest = np.concatenate([edge, _sliding(phrases, around, np.minimum), edge])
    return np.flatnonzero(_sliding(lowest, around, np.maximum) == phrases)


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").split()


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))


def _phrase_batches(batches: Iterator[pa.RecordBatch], window: int, phrase: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, found, times = [], [], []
        for i, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            phrases = sequence_hashes(word_hashes(_words(text.as_py())), phrase)
            hashes, n = np.unique(phrases[selected_phrases(phrases, window - phrase + 1)], return_counts=True)
            ids.append(np.full(len(n), i, dtype=np.int64))
            found.append(hashes)
            times.append(np.minimum(n, 2))
        if ids:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(ids)), _signed(np.concatenate(found)), pa.array(np.concatenate(times).astype(np.int8))], names=["id", "phrase", "times"])


def _locate(texts: list[np.ndarray], phrases: list[np.ndarray], recurring: list[np.ndarray], window: int, phrase: int) -> list[np.ndarray]:
    """Start positions of the windows whose selected phrase recurs, for each text of a block."""
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH, ahocorasick.KEY_SEQUENCE)
    codes = [(words >> np.uint64(32)).tolist() for words in texts]
    for words, starts in zip(codes, recurring):
        for s in starts.tolist():
            automaton.add_word(tuple(words[s : s + phrase]))
    if not len(automaton):
        return [np.zeros(0, dtype=np.int64) for _ in texts]
    automaton.make_automaton()
    out, around = [], window - phrase + 1
    for words, hashes in zip(codes, phrases):
        if len(words) < window:
            out.append(np.zeros(0, dtype=np.int64))
            continue
        at = np.fromiter((end for end, _ in automaton.iter(tuple(words))), dtype=np.int64) - phrase + 1
        located = np.full(len(hashes), np.iinfo(np.uint64).max, dtype=np.uint64)
        located[at] = hashes[at]
        out.append(np.flatnonzero(_sliding(located, around, np.minimum) == _sliding(hashes, around, np.minimum)))
    return out


def _runs(starts: np.ndarray) -> np.ndarray:
    """Ascending positions as alternating run starts and run ends."""
    cut = np.flatnonzero(np.diff(starts) != 1)
    return np.column_stack([starts[np.concatenate([[0], cut + 1])], starts[np.concatenate([cut, [len(starts) - 1]])] + 1]).ravel() if len(starts) else starts


def _positions(runs: np.ndarray) -> np.ndarray:
    return np.concatenate([np.zeros(0, dtype=np.int64), *[np.arange(a, b) for a, b in runs.reshape(-1, 2)]])


def _candidate_batches(batches: Iterator[pa.RecordBatch], window: int, phrase: int) -> Iterator[pa.RecordBatch]:
    """Stream blocks of texts through the automaton of their recurring phrases."""
    for whole in batches:
        for first in range(0, len(whole), BLOCK_TEXTS):
            batch = whole.slice(first, BLOCK_TEXTS)
            words = [zstandard.decompress(t.as_py()).split() for t in batch.column("packed")]
            hashes = [word_hashes(w) for w in words]
            phrases = [sequence_hashes(w, phrase) for w in hashes]
            recurring = []
            for found, once in zip(phrases, batch.column("once")):
                starts = selected_phrases(found, window - phrase + 1)
                once = once.values.to_numpy(zero_copy_only=False).view(np.uint64) if once.is_valid else np.zeros(0, dtype=np.uint64)
                recurring.append(starts[~np.isin(found[starts], once)])
            runs = [_runs(x) for x in _locate(hashes, phrases, recurring, window, phrase)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("packed"), pa.array([r.tolist() for r in runs], pa.list_(pa.int32()))], names=["id", "packed", "runs"])


def _window_hashes(words: list[bytes], runs: list[int], window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and two hashes of each window in ``runs``; only the words they span are hashed."""
    spans = list(zip(runs[::2], runs[1::2]))
    hashes = word_hashes(list(chain.from_iterable(words[a : b + window - 1] for a, b in spans)))
    first = np.concatenate([[0], np.cumsum([b - a + window - 1 for a, b in spans])]).tolist()
    at = _positions(np.array([x for f, (a, b) in zip(first, spans) for x in (f, f + b - a)], dtype=np.int64))
    return _positions(np.asarray(runs, dtype=np.int64)), sequence_hashes(hashes, window, 1)[at], sequence_hashes(hashes, window, 2)[at]


def _window_batches(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i, packed, runs in zip(*(batch.column(c).to_pylist() for c in ("id", "packed", "runs"))):
            if runs:
                _, h, g = _window_hashes(zstandard.decompress(packed).split(), runs, window)
                h, first = np.unique(h, return_index=True)
                yield pa.RecordBatch.from_arrays([_signed(h), pa.array((g[first] >> np.uint64(32)).astype(np.uint32).view(np.int32)), pa.array(np.full(len(h), i, dtype=np.int64))], names=["h", "g", "id"])


def _cleaned_batches(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, packed, runs, owned = (batch.column(c) for c in ("id", "packed", "runs", "owned"))
        kept, total, removed = [], [], []
        for k in range(len(batch)):
            text = zstandard.decompress(packed[k].as_py())
            if not len(runs[k]):
                total.append(text.count(b" ") + 1 if text else 0)
                removed.append(0)
                kept.append(text.decode())
                continue
            words = text.split()
            starts, h, _ = _window_hashes(words, runs[k].as_py(), window)
            mine = owned[k].values.to_numpy(zero_copy_only=False).view(np.uint64) if owned[k].is_valid else np.zeros(0, dtype=np.uint64)
            first = np.zeros(len(h), dtype=bool)
            first[np.unique(h, return_index=True)[1]] = True
            repeated = starts[~(first & np.isin(h, mine))]
            change = np.zeros(len(words) + 1, dtype=np.int64)
            change[repeated] += 1
            change[repeated + window] -= 1
            covered = np.cumsum(change[:-1]) > 0
            total.append(len(words))
            removed.append(int(covered.sum()))
            kept.append(b" ".join([w for w, c in zip(words, covered.tolist()) if not c] if removed[-1] else words).decode())
        yield pa.RecordBatch.from_arrays([ids, pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())], names=["id", "n_words", "n_removed", "text"])


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 20, phrase: int = PHRASE_WORDS) -> DataFrame:
    """Remove every word covered by a window of ``window`` words that also starts earlier,
    in a document with a smaller id or further up in the same one.

    Returns ``id_col, n_words, n_removed, text`` per row, the kept words joined by single
    spaces. Words are split at ASCII white space and compared exactly; windows are judged
    on the input. A NULL text has no words. Rows that share an id count as one document,
    a missing id as the smallest; shorter texts than a window stay whole.
    """
    work_dir(docs.sparkSession)
    missing = F.lit(-(1 << 63)).cast("long")
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), missing).alias("id"), F.col(text_col).alias("text"))
    phrases = texts.mapInArrow(lambda b: _phrase_batches(b, window, phrase), "id long, phrase long, times byte")
    once = phrases.groupBy("phrase").agg(F.sum("times").alias("n"), F.min("id").alias("id")).where("n = 1")
    once = once.groupBy("id").agg(F.collect_list("phrase").alias("once"))  # bounded by the words of one text

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=5)  # written up to three times
        for batch in batches:
            data = [pack.compress(b" ".join(_words(t.as_py()))) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(data, pa.binary())], names=["id", "packed"])

    blocks = texts.mapInArrow(packed, "id long, packed binary").join(once, "id", "left")
    found = blocks.mapInArrow(lambda b: _candidate_batches(b, window, phrase), "id long, packed binary, runs array<int>").checkpoint()
    windows = found.mapInArrow(lambda b: _window_batches(b, window), "h long, g int, id long")
    owned = windows.groupBy("h", "g").agg(F.min("id").alias("id")).groupBy("id").agg(F.collect_list("h").alias("owned"))
    # Texts without such windows are finished; only the others are shuffled once more.
    whole = found.where("size(runs) = 0").withColumn("owned", F.lit(None).cast("array<long>"))
    judged = found.where("size(runs) > 0").join(owned, "id", "left").unionByName(whole)
    cleaned = judged.mapInArrow(lambda b: _cleaned_batches(b, window), "id long, n_words long, n_removed long, text string")
    return cleaned.select(F.when(F.col("id") != missing, F.col("id")).alias(id_col), "n_words", "n_removed", "text")
