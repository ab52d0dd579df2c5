"""Mix sources, languages and topics to target token shares by raking and sampling."""

from __future__ import annotations

import warnings
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabreg.session import work_dir

OTHER = "(other)"
BROADCAST_CELLS = 100_000
COMPROMISE = 0.9  # exponent of each correction when targets contradict each other

# What a text is about, by the first pattern found in it.
TOPICS = {
    "legal notices": r"(?i)licen[sc]e|all rights reserved|copyright",
    "credentials and code": r"(?i)password\s*[=:]|token\s*[=:]|AKIA[0-9A-Z]{12}|function\s*\(|#include|import ",
    "contacts": r"@[\w-]+\.|\+\d{1,3} ?\(?\d{3}",
    "menus and tables": r" \| ",
}


def topic_of(text: Column, topics: Mapping[str, str] = TOPICS) -> Column:
    """The first topic whose pattern a text holds; otherwise ``(other)``."""
    out = F.lit(OTHER)
    for name, pattern in reversed(topics.items()):
        out = F.when(text.rlike(pattern), name).otherwise(out)
    return out


def word_count(text: Column) -> Column:
    """Number of blanks, tabs and line breaks plus one: a cheap stand-in for a token count."""
    solid = text
    for blank in " \n\t":
        solid = F.replace(solid, F.lit(blank), F.lit(""))
    return F.when(F.coalesce(F.length(text), F.lit(0)) == 0, 0).otherwise(F.length(text) - F.length(solid) + 1)


def rake(cells: DataFrame, targets: Mapping[str, Mapping[str, float]], spread: str, power: float, tolerance: float = 1e-6, max_rounds: int = 200) -> tuple[DataFrame, dict[str, dict[str, float]]]:
    """Iterative proportional fitting of ``cells`` (``spread``, the target columns, ``tokens``).

    ``targets`` gives the wanted share of each level of its columns, above 0. Levels it does
    not name keep their present share, and shares of levels without tokens go to the others.
    The column ``spread``, which may have any number of levels, aims at its present shares raised to ``power`` and scaled to 1. Returns the
    factor of each level of ``spread`` as a table and those of the other columns. Each
    round is one aggregation: the factors of ``spread`` follow from the others row by row,
    and only sums over the few levels named in ``targets`` reach the driver.

    Targets that contradict each other, such as a large source in one language with a small
    share, get a compromise: corrections raised to ``COMPROMISE`` settle where the shares of
    all columns are near their targets in relative entropy and every cell keeps a weight above
    0. A warning then names the shares reached.
    """
    names = list(targets)
    levels, wanted = {}, {}
    for c in names:
        present = cells.groupBy(c).agg(F.sum("tokens").alias("t")).where("t > 0").orderBy(c).collect()
        levels[c] = [r[0] for r in present]
        tokens = np.array([r["t"] for r in present], dtype=np.float64)
        named = np.array([v in targets[c] for v in levels[c]], dtype=bool)
        share = tokens / max(tokens.sum(), 1.0)
        aims = np.array([targets[c].get(v, 0.0) for v in levels[c]])
        if (aims[named] <= 0).any():
            raise ValueError(f"target shares of {c} must be above 0")
        wanted[c] = np.where(named, aims, share)
        wanted[c][named] *= (1 - share[~named].sum()) / max(aims.sum(), 1e-300)
    factors = {c: np.ones(len(levels[c])) for c in names}
    per_level = cells.groupBy(spread).agg(F.sum("tokens").alias("_t"), F.collect_list(F.struct(*names, "tokens")).alias("_cells")).where("_t > 0")
    total = per_level.agg(F.sum(F.pow("_t", F.lit(power)))).first()[0] or 1.0
    per_level = per_level.withColumn("_aim", F.pow("_t", F.lit(power)) / total)

    def look_up(column: str, value: Column) -> Column:
        pairs = [x for v, f in zip(levels[column], factors[column]) for x in (F.lit(v), F.lit(float(f)))]
        return F.element_at(F.create_map(*pairs), value)

    def with_factor() -> DataFrame:
        def weighted(c: Column) -> Column:
            out = c["tokens"].cast("double")
            for n in names:
                out = out * look_up(n, c[n])
            return out

        mass = F.aggregate("_cells", F.lit(0.0), lambda s, c: s + weighted(c))
        return per_level.withColumn("_mass", mass).withColumn("_factor", F.pow(F.col("_aim") / F.col("_mass"), F.lit(pull)))

    pull, before = 1.0, None
    for done in range(2 * max_rounds):
        if not all(levels.values()):
            break
        sums = with_factor().select("_factor", F.explode("_cells").alias("c")).groupBy(*[F.col(f"c.{n}").alias(n) for n in names]).agg(F.sum(F.col("_factor") * F.col("c.tokens")).alias("w")).collect()
        table = np.zeros([len(levels[c]) for c in names])
        for r in sums:
            table[tuple(levels[c].index(r[c]) for c in names)] = r["w"]
        last, before = before, _shares(table, factors, names)
        moved = _distance(before, last) if last else np.inf
        if _distance(before, wanted) <= tolerance or (pull < 1 and moved <= tolerance):
            break
        if pull == 1 and (moved <= tolerance / 100 or done >= max_rounds - 1):
            pull, before, factors = COMPROMISE, None, {c: np.ones(len(levels[c])) for c in names}
            continue
        now = before
        for _ in range(1000):
            earlier = now
            for c in names:
                factors[c] = (factors[c] * wanted[c] / _shares(table, factors, names)[c]) ** pull
            now = _shares(table, factors, names)
            if _distance(now, wanted) <= tolerance / 10 or _distance(now, earlier) <= tolerance / 1000:
                break
    if pull < 1:
        reached = with_factor().select("_aim", (F.col("_factor") * F.col("_mass")).alias("w"))
        whole = reached.agg(F.sum("w")).first()[0]
        gap = reached.agg(F.max(F.abs(F.col("w") / whole - F.col("_aim")))).first()[0]
        found = {c: {v: (round(float(x), 4), round(float(y), 4)) for v, x, y in zip(levels[c], before[c], wanted[c])} for c in names}
        warnings.warn(f"the target shares contradict each other; reached and wanted: {found}; largest gap of {spread}: {gap:.4f}", stacklevel=2)
    return with_factor().select(spread, F.col("_factor").alias("factor")), {c: dict(zip(levels[c], factors[c].tolist())) for c in names}


def _distance(a: Mapping[str, np.ndarray], b: Mapping[str, np.ndarray]) -> float:
    """Largest difference between two sets of shares."""
    return max(np.abs(a[c] - b[c]).max() for c in a)


def _shares(table: np.ndarray, factors: Mapping[str, np.ndarray], names: list[str]) -> dict[str, np.ndarray]:
    """Share of each level of each column under the factors."""
    for axis, c in enumerate(names):
        table = table * factors[c].reshape([-1 if a == axis else 1 for a in range(len(names))])
    return {c: table.sum(axis=tuple(a for a in range(len(names)) if a != axis)) / table.sum() for axis, c in enumerate(names)}


def mix_documents(
    docs: DataFrame,
    languages: Mapping[str, float],
    topics: Mapping[str, float],
    source_power: float = 0.7,
    seed: int = 11,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    language_col: str = "lang",
    keep: Sequence[str] | None = None,
    size: float | None = None,
) -> DataFrame:
    """``docs`` with ``topic, n_tokens, probability, sampled``, which replace columns of these names.

    Tokens are raked to the shares in ``languages`` and ``topics`` (levels not named there
    count as ``(other)``) and to source shares flattened by ``source_power``. A document is
    sampled if the hash of its id and text is below its probability. Missing sources form a
    source of their own. Texts without tokens weigh nothing and are kept.

    ``size`` is the number of tokens to sample, as a multiple of those in ``docs``. Documents
    of scarce cells are repeated to reach it: the columns ``weight``, the expected number of
    copies, and ``copies``, the number drawn, are added, and ``probability`` is that of at
    least one copy. Without ``size`` no document is repeated, so the scarcest cell, which is
    kept whole, limits the whole sample.

    ``keep`` names the columns of ``docs`` to return, all by default. Without the text among
    them, texts are read once instead of twice.
    """
    work_dir(docs.sparkSession)
    keep = docs.columns if keep is None else keep
    text = F.col(text_col)

    def level(value: Column, known: Mapping[str, float]) -> Column:
        return F.when(value.isin(*known), value).otherwise(OTHER)

    marked = docs.select(
        *keep,
        F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("_source"),
        level(F.col(language_col), languages).alias("_lang"),
        level(F.coalesce(topic_of(text), F.lit(OTHER)), topics).alias("_topic"),
        word_count(text).alias("_tokens"),
        (F.pmod(F.xxhash64(F.lit(seed), F.col(id_col), text), F.lit(1 << 53)) / float(1 << 53)).alias("_drawn"),
    )
    if text_col not in keep:
        marked = marked.checkpoint()
    cells = marked.groupBy("_source", "_lang", "_topic").agg(F.sum("_tokens").alias("tokens")).checkpoint()
    sources, factors = rake(cells, {"_lang": languages, "_topic": topics}, "_source", source_power)
    weights = cells.where("tokens > 0").join(sources, "_source")
    for c in ("_lang", "_topic"):
        pairs = [F.lit(x) for pair in factors[c].items() for x in pair] or [F.lit(OTHER), F.lit(1.0)]
        weights = weights.withColumn("factor", F.col("factor") * F.element_at(F.create_map(*pairs), F.col(c)))
    weights = weights.select("_source", "_lang", "_topic", F.col("factor").alias("_factor"), (F.col("factor") * F.col("tokens")).alias("_mass"), F.col("tokens").alias("_all")).checkpoint()
    known = weights.agg(F.max("_factor").alias("top"), F.sum("_mass").alias("mass"), F.sum("_all").alias("tokens"), F.count("*").alias("cells")).first()
    unit = known["top"] if size is None or not known["cells"] else known["mass"] / (size * known["tokens"])
    weights = weights.drop("_mass", "_all")
    if known["cells"] <= BROADCAST_CELLS:
        weights = F.broadcast(weights)
    share = F.when(F.col("_tokens") == 0, 1.0).otherwise(F.col("_factor") / (unit or 1.0))
    out = marked.join(weights, ["_source", "_lang", "_topic"], "left").withColumn("_w", F.coalesce(share, F.lit(1.0)))
    added = {"topic": F.col("_topic"), "n_tokens": F.col("_tokens"), "probability": F.least("_w", F.lit(1.0)), "sampled": F.col("_drawn") < F.col("_w")}
    if size is not None:
        whole = F.floor("_w")
        added |= {"weight": F.col("_w"), "copies": whole + (F.col("_drawn") < F.col("_w") - whole).cast("long")}
    return out.select(*[c for c in keep if c not in added], *[value.alias(name) for name, value in added.items()])
