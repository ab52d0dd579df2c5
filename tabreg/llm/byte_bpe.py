"""Byte-level BPE: token ids with character offsets, and exact decoding."""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
CACHED_CHUNKS = 100_000  # about 20 MB of each Python worker
CACHED_CHARS = 48
SLICE_TEXTS = 128  # texts encoded at a time

# A split match never crosses a space that text follows, so texts are cut there first,
# but not at their start, which would leave an empty chunk.
_CHUNKS = re.compile(r"(?!\A)(?= \S)")


def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(0x100 + i) for i, b in enumerate(hidden)}


def _merges(ranks: dict[bytes, int]) -> list[tuple[bytes, bytes]]:
    """The pair that forms each token, in rank order: what lower ranks leave of its bytes."""
    pairs = []
    for token, rank in sorted(ranks.items(), key=lambda x: x[1]):
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            known = [(ranks.get(a + b, rank), i) for i, (a, b) in enumerate(zip(parts, parts[1:]))]
            low, i = min(known)
            if low >= rank:
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        if len(parts) == 2:
            pairs.append((parts[0], parts[1]))
    return pairs


class ByteBPE:
    """A byte-level BPE vocabulary given as ranks (token bytes to id).

    ``encode`` and ``decode`` add columns to a DataFrame, Arrow batch by Arrow batch; the
    vocabulary reaches the tasks as a broadcast of its own size.
    """

    def __init__(self, ranks: dict[bytes, int], split_pattern: str = SPLIT_PATTERN) -> None:
        self.ranks = ranks
        shown = byte_characters()

        def text(token: bytes) -> str:
            return "".join(shown[b] for b in token)

        model = models.BPE(vocab={text(t): i for t, i in ranks.items()}, merges=[(text(a), text(b)) for a, b in _merges(ranks)])
        tokenizer = Tokenizer(model)
        split = pre_tokenizers.Split(Regex(split_pattern), behavior="isolated")
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence([split, pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self.definition = tokenizer.to_str()

    @classmethod
    def from_file(cls, path: str, split_pattern: str = SPLIT_PATTERN) -> ByteBPE:
        """Read a rank file: one base64 token and its rank per line."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}, split_pattern)

    def __getstate__(self) -> dict:
        return {"ranks": self.ranks, "definition": self.definition}

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self.definition)

    @cached_property
    def _known(self) -> dict[str, bytes]:
        return {}

    @cached_property
    def _token_bytes(self) -> pa.Array:
        """The byte table: each id's bytes, and an empty entry at the end for unknown ids."""
        table = [b""] * (max(self.ranks.values(), default=-1) + 2)
        for token, i in self.ranks.items():
            table[i] = token
        return pa.array(table, pa.binary())

    @cached_property
    def _token_sizes(self) -> np.ndarray:
        return np.diff(np.frombuffer(self._token_bytes.buffers()[1], dtype=np.int32)).astype(np.int64)

    def ids(self, texts: list[str | None]) -> list[np.ndarray]:
        """Token ids of each text; NULL counts as empty. Special tokens are ordinary text."""
        chunks = [_CHUNKS.split(t) if t else [] for t in texts]
        known = self._known
        if len(known) > CACHED_CHUNKS:
            known.clear()
        found = self._encode([c for c in set(chain.from_iterable(chunks)) if c not in known])
        known.update((c, ids) for c, ids in found.items() if len(c) <= CACHED_CHARS)
        return [np.frombuffer(b"".join([known[c] if c in known else found[c] for c in part]), dtype=np.int32) for part in chunks]

    def _encode(self, chunks: list[str]) -> dict[str, bytes]:
        """Ids of new chunks. Those that start with a space are encoded many at a time, as
        one text, and told apart by the bytes of their tokens."""
        later = [c for c in chunks if c[0] == " "]
        groups = [[c] for c in chunks if c[0] != " "] + [later[i : i + 512] for i in range(0, len(later), 512)]
        found = {}
        for group, encoding in zip(groups, self._tokenizer.encode_batch_fast(["".join(g) for g in groups], add_special_tokens=False)):
            ids = np.array(encoding.ids, dtype=np.int32)
            ends = np.cumsum([len(c.encode("utf-8", "replace")) for c in group])
            cuts = [0, *(4 * np.searchsorted(np.cumsum(self._token_sizes[ids]), ends, side="left") + 4).tolist()]
            data = ids.tobytes()
            found.update((c, data[a:b]) for c, a, b in zip(group, cuts, cuts[1:]))
        return found

    def offsets(self, text: str | None, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First character of each token and the one after its last; the tokens that share
        a split character all cover it."""
        data = np.frombuffer((text or "").encode("utf-8", "replace"), dtype=np.uint8)
        character = np.cumsum((data & 0xC0) != 0x80, dtype=np.int32) - 1
        ends = np.cumsum(self._token_sizes[ids])
        return character[ends - self._token_sizes[ids]], character[ends - 1] + 1

    def encode(self, docs: DataFrame, text_col: str = "text", offsets: bool = True) -> DataFrame:
        """``docs`` with the array columns ``ids``, ``starts`` and ``ends``, or without
        ``offsets`` with ``ids`` alone; columns of these names are replaced."""
        names = ["ids", "starts", "ends"] if offsets else ["ids"]
        return self._with_columns(docs, lambda bpe, batch: bpe._encoded(batch.column(text_col), offsets), {n: T.ArrayType(T.IntegerType()) for n in names})

    def decode(self, docs: DataFrame, ids_col: str = "ids", name: str = "decoded") -> DataFrame:
        """``docs`` with the exact bytes of an id column, which are text where they are whole
        characters. NULL and ids outside the vocabulary give no bytes."""
        return self._with_columns(docs, lambda bpe, batch: [bpe._decoded(batch.column(ids_col))], {name: T.BinaryType()})

    def round_trip(self, docs: DataFrame, text_col: str = "text", offsets: bool = True) -> DataFrame:
        """``encode`` and then ``decode`` of its ids in one pass, which needs half as many
        Python workers, and so half their memory, as one after the other."""

        def both(bpe: ByteBPE, batch: pa.RecordBatch) -> list[pa.Array]:
            encoded = bpe._encoded(batch.column(text_col), offsets)
            return [*encoded, bpe._decoded(encoded[0])]

        names = ["ids", "starts", "ends"] if offsets else ["ids"]
        return self._with_columns(docs, both, {n: T.ArrayType(T.IntegerType()) for n in names} | {"decoded": T.BinaryType()})

    def _encoded(self, column: pa.Array, offsets: bool) -> list[pa.Array]:
        texts = column.to_pylist()
        ids = self.ids(texts)
        parts = [ids, *zip(*(self.offsets(t, i) for t, i in zip(texts, ids)))] if offsets else [ids]
        limits = pa.array(np.concatenate([[0], np.cumsum([len(i) for i in ids])]).astype(np.int32))
        return [pa.ListArray.from_arrays(limits, pa.array(np.concatenate(p).astype(np.int32, copy=False))) for p in parts]

    def _decoded(self, ids: pa.Array) -> pa.Array:
        table = self._token_bytes
        limits = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False))])
        flat = ids.flatten().fill_null(-1).to_numpy(zero_copy_only=False)
        flat = np.where((flat < 0) | (flat >= len(table)), len(table) - 1, flat)
        tokens = table.take(pa.array(flat))
        ends = np.frombuffer(tokens.buffers()[1], dtype=np.int32)[limits] if len(flat) else np.zeros(len(ids) + 1, dtype=np.int32)
        return pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(ends.tobytes()), tokens.buffers()[2] or pa.py_buffer(b"")])

    def _with_columns(self, docs: DataFrame, compute: Callable[[ByteBPE, pa.RecordBatch], list[pa.Array]], added: dict[str, T.DataType]) -> DataFrame:
        """Add columns computed from small slices of each Arrow batch, to bound memory. The
        broadcast keeps a worker's known chunks from one task to the next."""
        kept = [c for c in docs.columns if c not in added]
        shared = docs.sparkSession.sparkContext.broadcast(self)

        def batches(incoming: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for whole in incoming:
                for first in range(0, len(whole), SLICE_TEXTS):
                    batch = whole.slice(first, SLICE_TEXTS)
                    yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *compute(shared.value, batch)], names=[*kept, *added])

        schema = T.StructType([*(docs.schema[c] for c in kept), *(T.StructField(n, t) for n, t in added.items())])
        return docs.mapInArrow(batches, schema)
