"""Replay a least-squares model through time, each period valued by what was known before it."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

SINGULAR = 1e-12  # smallest eigenvalue, of a correlation matrix, that still counts as one best fit


def _fit(gram: np.ndarray, columns: list[int], label: int) -> tuple[float, np.ndarray] | None:
    """Intercept and slopes from exact sums of products, where column 0 is constant 1;
    None if more than one fit is best."""
    n, used = gram[0, 0], [*columns, label]
    centred = (n * gram[np.ix_(used, used)] - np.outer(gram[0, used], gram[0, used])).astype(float)
    scale = np.sqrt(np.diag(centred))[:-1]
    if (scale == 0).any():
        return None
    alike = centred[:-1, :-1] / np.outer(scale, scale)
    if np.linalg.eigvalsh(alike)[0] < SINGULAR:
        return None
    slopes = np.linalg.solve(alike, centred[:-1, -1] / scale) / scale
    return float((gram[0, label] - slopes @ gram[0, columns].astype(float)) / n), slopes


def _models(cells: list[Row], period: str, numbers: Sequence[str], levels: Sequence[str]) -> list[tuple]:
    """One model per period but the first: ``period, n_train, intercept, slopes, effects``,
    where ``effects`` maps every level seen so far to what it adds."""
    terms = 2 + len(numbers)  # the constant, the numbers and the label
    slot = {level: terms + i for i, level in enumerate(sorted({(c, row[c]) for row in cells for c in levels}))}
    gram = np.zeros((terms + len(slot),) * 2, dtype=object)
    seen: dict[str, list[str]] = {c: [] for c in levels}
    out = []
    for now in sorted({row[period] for row in cells}):
        if gram[0, 0]:
            free = [slot[c, v] for c in levels for v in sorted(seen[c])[1:]]  # the first level is the reference
            columns = [*range(1, terms - 1), *free]
            fitted = _fit(gram, columns, terms - 1)
            intercept, slopes = fitted or (None, np.zeros(len(columns)))
            effect = dict(zip(columns, slopes.tolist()))
            effects = [{v: effect.get(slot[c, v], 0.0) for v in seen[c]} for c in levels]
            out.append((now, int(gram[0, 0]), intercept, slopes[: len(numbers)].tolist(), effects))
        for row in (r for r in cells if r[period] == now):
            products = np.array([int(v) for v in row["products"]], dtype=object).reshape(terms, terms)
            at = [*range(terms), *[slot[c, row[c]] for c in levels]]
            source = [*range(terms), *[0] * len(levels)]  # a level's column is 1 in all rows of its cell
            gram[np.ix_(at, at)] += products[np.ix_(source, source)]
            for c in levels:
                seen[c] = sorted({*seen[c], row[c]})
    return out


def backtest(rows: DataFrame, period: str, label: str, numbers: Sequence[str], levels: Sequence[str]) -> DataFrame:
    """Errors of each ``period`` under the model of all earlier ones.

    The model is unpenalised least squares with intercept on the integer columns
    ``numbers`` and the texts ``levels``; no column holds NULL. Returns ``period, n_train,
    n_test, n_skipped, rmse, mae, mean_error``, without the first period. Rows with a level
    that the model never saw are skipped; errors are NULL without a unique model.

    Every model comes from sums per period and combination of levels, so rows are read
    twice however many periods there are, and the driver holds one row per such cell: the
    levels must be categories, as for a model's encoder.
    """
    spark = rows.sparkSession
    terms = [F.lit(1).cast("long"), *[F.col(c).cast("long") for c in (*numbers, label)]]
    products = F.array(*[F.sum((a * b).cast("decimal(20,0)")) for a in terms for b in terms])
    cells = rows.groupBy(period, *levels).agg(products.alias("products")).collect()
    schema = f"{period} date, n_train long, intercept double, slopes array<double>, effects array<map<string,double>>"
    models = spark.createDataFrame(_models(cells, period, numbers, levels), schema)
    scored = rows.join(F.broadcast(models), period)  # one row per period
    added = [F.try_element_at(F.get("effects", F.lit(i)), F.col(c)) for i, c in enumerate(levels)]
    known = F.lit(True)
    prediction = F.col("intercept")
    for i, c in enumerate(numbers):
        prediction = prediction + F.get("slopes", F.lit(i)) * F.col(c)
    for effect in added:
        known, prediction = known & effect.isNotNull(), prediction + effect
    scored = scored.select(period, "n_train", known.alias("known"), (prediction - F.col(label)).alias("error"))
    return scored.groupBy(period, "n_train").agg(
        F.count_if("known").alias("n_test"),
        F.count_if(~F.col("known")).alias("n_skipped"),
        F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse"),
        F.avg(F.abs("error")).alias("mae"),
        F.avg("error").alias("mean_error"),
    )
