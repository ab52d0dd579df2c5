"""Chat formatting: one training text per conversation, with a loss mask, reversibly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEP, NEXT, END = "<|im_start|>", "<|im_sep|>", "<|im_next|>", "<|im_end|>"

# What a control string of common chat templates starts with; a backslash after the first
# character takes its meaning away, and one more is added where there already are some.
_CONTROL = r"\||/?s>|/?INST\]|</?SYS>>"


def escape(text: Column) -> Column:
    """``text`` without control strings; ``unescape`` gives it back exactly."""
    return F.regexp_replace(text, rf"([<\[])(\\*)({_CONTROL})", r"$1$2\\$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*)\\({_CONTROL})", "$1$2$3")


def format_chats(rows: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text", learned: Sequence[str] = ("assistant",)) -> DataFrame:
    """One row per conversation: ``conv, formatted, loss_spans``.

    Turns are sorted by ``turn`` (NULL first; equal ones by role and text), and adjacent
    turns of one role are merged under one header, each text kept apart by a control
    string. A NULL role or text is empty; every row is kept, repeated ones too, and rows
    without a conversation id form one conversation. ``loss_spans`` lists the first
    character (from 1) and the length of each text of the ``learned`` roles. A
    conversation becomes one value, so its turns meet in one task.
    """
    turns = rows.groupBy(conv).agg(
        F.array_sort(F.collect_list(F.struct(F.coalesce(turn, F.lit(-(1 << 62))).alias("turn"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text")))).alias("turns")
    )
    said = "struct<role: string, texts: array<string>>"

    def merge(done: Column, t: Column) -> Column:
        last = F.try_element_at(done, F.lit(-1))
        text = F.array(escape(t["text"]))
        same = F.struct(last["role"].alias("role"), F.concat(last["texts"], text).alias("texts"))
        new = F.struct(t["role"].alias("role"), text.alias("texts"))
        return F.when(last["role"] == t["role"], F.concat(F.slice(done, 1, F.size(done) - 1), F.array(same))).otherwise(F.concat(done, F.array(new))).cast(f"array<{said}>")

    merged = turns.select(conv, F.aggregate("turns", F.array().cast(f"array<{said}>"), merge).alias("turns"))

    def pieces(t: Column) -> Column:
        """Every text with the control strings before it, and whether it is learned."""
        head = F.concat(F.lit(START), escape(t["role"]), F.lit(SEP))
        return F.transform(t["texts"], lambda x, i: F.struct(
            F.concat(F.when(i == 0, head).otherwise(F.lit(NEXT))).alias("before"),
            x.alias("text"),
            F.when(i == F.size(t["texts"]) - 1, F.lit(END)).otherwise("").alias("after"),
            t["role"].isin(*learned).alias("learned"),
        ))

    parts = merged.select(conv, F.flatten(F.transform("turns", pieces)).alias("parts"))

    def place(s: Column, p: Column) -> Column:
        start = s["at"] + F.length(p["before"])
        span = F.when(p["learned"], F.array(F.struct(start.alias("start"), F.length(p["text"]).alias("length")))).otherwise(F.array())
        return F.struct((start + F.length(p["text"]) + F.length(p["after"])).alias("at"), F.concat(s["spans"], span).alias("spans"))

    none = F.array().cast("array<struct<start: int, length: int>>")
    return parts.select(
        conv,
        F.array_join(F.transform("parts", lambda p: F.concat(p["before"], p["text"], p["after"])), "").alias("formatted"),
        F.aggregate("parts", F.struct(F.lit(1).alias("at"), none.alias("spans")), place, lambda s: s["spans"]).alias("loss_spans"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of ``role, text``."""
    merged = F.filter(F.split(formatted, F.lit(r"\Q" + END + r"\E")), lambda t: t != "")

    def turns(t: Column) -> Column:
        role = unescape(F.substring_index(F.substring(t, F.lit(len(START) + 1), F.length(t)), SEP, 1))
        texts = F.substring(t, F.instr(t, SEP) + len(SEP), F.length(t))
        return F.transform(F.split(texts, F.lit(r"\Q" + NEXT + r"\E"), -1), lambda x: F.struct(role.alias("role"), unescape(x).alias("text")))

    return F.flatten(F.transform(merged, turns))


def read_learned(formatted: Column, loss_spans: Column) -> Column:
    """The texts under the loss mask, in order, with nothing between."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(F.substring(formatted, s["start"], s["length"]))), "")
