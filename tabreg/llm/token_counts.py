"""Token counts under a unigram vocabulary, without building the tokens."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable
from functools import cached_property

import ahocorasick
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
CACHED_WORDS = 300_000
CACHED_CHARS = 64


class UnigramCounter:
    """Counts the pieces of the best segmentation under ``(piece, score)`` pairs.

    An Aho-Corasick automaton lists the vocabulary pieces that end at each character;
    dynamic programming carries the best score and its number of pieces. Of equal
    scores the longest last piece wins, as in the tokenizers library. A character
    without a piece costs the lowest score less 10 and counts as one piece per UTF-8
    byte, or with ``byte_fallback=False`` as one piece per run of such characters.
    Spaces become U+2581 and one is put in front. If no piece crosses a word start, words
    are counted apart and remembered, with the same result for exactly representable sums.
    """

    def __init__(self, pieces: Iterable[tuple[str, float]], byte_fallback: bool = True) -> None:
        self.pieces = [(p, float(s)) for p, s in pieces if p]
        self.byte_fallback = byte_fallback
        self.unknown = min((s for _, s in self.pieces), default=0.0) - UNKNOWN_PENALTY
        crossing = re.compile(f"[^{SPACE}]{SPACE}")
        self.by_word = not any(crossing.search(p) for p, _ in self.pieces)

    @classmethod
    def from_sentencepiece(cls, path: str) -> UnigramCounter:
        """The ordinary pieces and scores of a SentencePiece model file."""
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        skipped = (model.is_control, model.is_unknown, model.is_byte, model.is_unused)
        ids = [i for i in range(model.get_piece_size()) if not any(f(i) for f in skipped)]
        has_bytes = any(model.is_byte(i) for i in range(model.get_piece_size()))
        return cls([(model.id_to_piece(i), model.get_score(i)) for i in ids], has_bytes)

    def __getstate__(self) -> dict:
        return {k: self.__dict__[k] for k in ("pieces", "byte_fallback", "unknown", "by_word")}

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for piece, score in self.pieces:
            automaton.add_word(piece, (len(piece), score))
        automaton.make_automaton()
        return automaton

    @cached_property
    def _known(self) -> dict[str, int]:
        return {}

    @cached_property
    def _characters(self) -> frozenset[str]:
        return frozenset(p for p, _ in self.pieces if len(p) == 1)

    def _count(self, text: str) -> int:
        """Viterbi over one text; ``best[e]`` is the score of the best path that ends at ``e``.

        The automaton lists the pieces that end at a character from long to short."""
        if not self._characters.issuperset(text):
            return self._count_unknown(text)
        best, count = [0.0, *[-math.inf] * len(text)], [0] * (len(text) + 1)
        for last, (length, score) in self._automaton.iter(text):
            start, end = last + 1 - length, last + 1
            total = best[start] + score
            if total > best[end]:
                best[end], count[end] = total, count[start] + 1
        return count[-1]

    def _count_unknown(self, text: str) -> int:
        """The same for a text with characters that are no piece of their own."""
        size = len(text)
        ending: list[list[tuple[int, float]]] = [[] for _ in range(size + 1)]
        if self.pieces:
            for last, match in self._automaton.iter(text):
                ending[last + 1].append(match)
        best, count, unknown = [0.0] * (size + 1), [0] * (size + 1), [False] * (size + 1)
        for end in range(1, size + 1):
            top, single = None, False
            for length, score in sorted(ending[end], reverse=True):
                single = single or length == 1
                total = best[end - length] + score
                if top is None or total > top:
                    top, count[end] = total, count[end - length] + 1
            if not single and (top is None or best[end - 1] + self.unknown > top):
                top, unknown[end] = best[end - 1] + self.unknown, True
                added = len(text[end - 1].encode("utf-8", "replace")) if self.byte_fallback else int(not unknown[end - 1])
                count[end] = count[end - 1] + added
            best[end] = top
        return count[size]

    def count(self, text: str | None) -> int:
        """Number of pieces of a text; 0 for an empty or NULL one."""
        if not text:
            return 0
        text = SPACE + text.replace(" ", SPACE)
        if not self.by_word:
            return self._count(text)
        known, total = self._known, 0
        if len(known) > CACHED_WORDS:
            known.clear()
        for word in _WORDS.findall(text):
            n = known.get(word)
            if n is None:
                n = self._count(word)
                if len(word) <= CACHED_CHARS:
                    known[word] = n
            total += n
        return total

    def counts(self, text: Column | str) -> Column:
        """``count`` as a column; the vocabulary is broadcast."""
        shared = SparkSession.getActiveSession().sparkContext.broadcast(self)

        @F.pandas_udf("long")
        def counted(texts: pd.Series) -> pd.Series:
            return pd.Series([shared.value.count(t) for t in texts], dtype="int64")

        return counted(text)


# A word with the spaces before it; trailing spaces are a word of their own.
_WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
