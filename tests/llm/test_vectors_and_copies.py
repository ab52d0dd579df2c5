"""Exact duplicates, vector codes and whitening against brute force, on made-up rows."""

import hashlib
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tabreg.llm import exact_dedup, jobs, spectral, tables, vector_codes, whitening


def write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


# ---------------------------------------------------------------- exact duplicates


def made_up_texts():
    rng = random.Random(5)
    texts = ["hot"] * 300 + ["", None, "", " ", "é", "é", "x" * 300_000, "x" * 300_000] + [f"text {rng.randrange(60)}" for _ in range(200)]
    rng.shuffle(texts)
    return [(i * 7, t) for i, t in enumerate(texts)]


def test_exact_duplicates_equal_brute_force(spark, tmp_path):
    rows = made_up_texts()
    data = write(spark, tmp_path, "documents", rows, "doc_id long, text string")
    found = {r["doc_id"]: tuple(r)[1:] for r in jobs.exact_duplicates(spark, data).collect()}
    size, keep = Counter(t or "" for _, t in rows), {t or "": i for i, t in sorted(rows)}
    want = {i: (keep[t or ""], size[t or ""], i == keep[t or ""], hashlib.sha256((t or "").encode()).hexdigest()) for i, t in rows}
    assert found == want


@pytest.mark.parametrize("counters", [1, 3, 1000])
def test_frequent_digests_are_few_and_complete(spark, counters):
    values = [b"a"] * 500 + [b"b"] * 260 + [bytes([i % 250, 1]) for i in range(240)]
    random.Random(1).shuffle(values)
    rows = spark.createDataFrame([(v,) for v in values], "digest binary").repartition(5)
    found = {bytes(r[0]) for r in exact_dedup.frequent_digests(rows, counters).collect()}
    assert len(found) <= counters
    assert found >= {v for v, n in Counter(values).items() if n > 2 * len(values) / (counters + 1)}


def test_summary_prunes_to_its_counters():
    batches = [pd.DataFrame({"digest": [bytes([i]) for i in range(k, k + 50)] + [b"hot"] * 30}) for k in range(0, 200, 10)]
    (out,) = exact_dedup.misra_gries(8)(iter(batches))
    counts = dict(zip(out["digest"], out["n"]))
    assert len(out) <= 8 and 600 - 1600 / 9 <= counts[b"hot"] <= 600


def test_dropping_exact_duplicates_keeps_whole_rows(spark):
    rows = [(1, "a", "p"), (2, "a", "q"), (2, "a", "q"), (None, "a", "r"), (None, "b", "s"), (None, "b", "s"), (3, None, "t"), (4, "", "u")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest string")
    for counters in (1, 100):
        kept = exact_dedup.drop_exact_duplicates(docs, counters=counters)
        assert kept.columns == docs.columns
        assert sorted((r["digest"] for r in kept.collect())) == ["q", "s", "u"]
        groups = exact_dedup.exact_groups(docs, counters=counters)
        assert sorted(str(r["doc_id"]) for r in groups.where("kept").collect()) == ["2", "4", "None"]
    assert exact_dedup.drop_exact_duplicates(docs.limit(0)).count() == exact_dedup.exact_groups(docs.limit(0)).count() == 0


def test_totals_reach_hot_rare_and_missing_keys(spark):
    rows = spark.createDataFrame([(k,) for k in [7] * 3000 + [None] * 50 + list(range(100, 1600))], "k int")
    totals = rows.groupBy("k").agg(F.count("*").alias("n"))
    found = tables.join_totals(rows, totals, "k", "n").collect()
    assert Counter(r["k"] for r in found) == Counter(r["k"] for r in rows.collect())
    assert {r["n"] for r in found if r["k"] == 7} == {3000} and {r["n"] for r in found if r["k"] is None} == {50}


# ---------------------------------------------------------------- vector codes


def made_up_vectors(n, width, seed=2):
    rng = np.random.default_rng(seed)
    x = rng.standard_normal((n, width)) * 0.2 + rng.integers(0, 6, (n, 1))
    x[n // 2 : n // 2 + 20] = x[3]
    return [(int(i), [float(c) for c in v], None if i % 11 == 0 else int(i % 3)) for i, v in zip(rng.permutation(n), x)]


ODD_VECTORS = [(9001, None, 1), (9002, [1.0, None] * 16, 1), (9003, [float("nan")] * 32, 2), (9004, [float("inf")] * 32, 2), (9005, [], 0)]


def brute_codes(rows, parts=16, entries=64, rounds=2):
    x = {i: [int(np.floor(256 * c)) for c in v] for i, v, _ in rows}
    width = len(next(iter(x.values()))) // parts
    cut = {i: [v[p * width : (p + 1) * width] for p in range(parts)] for i, v in x.items()}
    book = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]

    def nearest(p, v):
        return min((sum((a - b) ** 2 for a, b in zip(v, e)), j) for j, e in enumerate(book[p]))

    for _ in range(rounds):
        for p in range(parts):
            members = {}
            for v in cut.values():
                members.setdefault(nearest(p, v[p])[1], []).append(v[p])
            book[p] = [[sum(c) // len(members[j]) for c in zip(*members[j])] if j in members else e for j, e in enumerate(book[p])]
    final = {i: [nearest(p, v[p]) for p in range(parts)] for i, v in cut.items()}
    return final, ",".join(str(c) for p in book for e in p for c in e)


@pytest.mark.parametrize("n", [40, 300])
def test_vector_codes_equal_brute_force(spark, tmp_path, n):
    rows = made_up_vectors(n, 32)
    data = write(spark, tmp_path, "embeddings", rows + ODD_VECTORS, "vec_id long, embedding array<double>, label int")
    final, numbers = brute_codes(rows)
    labels = {i: label for i, _, label in rows}
    per_label = Counter()
    for i, parts in final.items():
        per_label[labels[i]] += sum(d for d, _ in parts)
    want = {i: ("".join(f"{j:02x}" for _, j in parts), sum(d for d, _ in parts), per_label[labels[i]], hashlib.sha256(numbers.encode()).hexdigest()) for i, parts in final.items()}
    assert {r["vec_id"]: tuple(r)[1:] for r in jobs.compressed_vectors(spark, data).collect()} == want


def test_bounds_save_searches_and_change_nothing():
    rng = np.random.default_rng(4)
    x = rng.integers(-200, 200, (3000, 2, 4))
    book = rng.integers(-200, 200, (2, 30, 4))
    history, known, searched = [book], [], []
    for _ in range(6):
        *known, own, n = vector_codes.nearest_entries(x, history, *known)
        exact = ((x[:, :, None] - history[-1]) ** 2).sum(axis=3)
        assert (known[0] == exact.argmin(axis=2)).all() and (own == exact.min(axis=2)).all()
        searched.append(n)
        means = [[x[known[0][:, p] == j, p].mean(axis=0) if (known[0][:, p] == j).any() else history[-1][p, j] for j in range(30)] for p in range(2)]
        history.append(np.floor(np.array(means)).astype(np.int64))
    assert searched[0] == 6000 and searched[-1] < 4000


def test_codes_restore_vectors_closely_and_empty_tables_give_none(spark):
    rows = made_up_vectors(200, 32)
    vectors = spark.createDataFrame([(i, v, "x") for i, v, _ in rows], "vec_id long, embedding array<double>, codes string")
    restored = {r["vec_id"]: r["restored"] for r in vector_codes.restore_vectors(vector_codes.compress_vectors(vectors)).collect()}
    wrong = np.mean([np.square(np.subtract(restored[i], v)).sum() for i, v, _ in rows])
    assert wrong < 0.1 * np.mean([np.square(np.subtract(v, np.mean([w for _, w, _ in rows], axis=0))).sum() for _, v, _ in rows])
    assert vector_codes.compress_vectors(vectors.limit(0)).rows.count() == 0


# ---------------------------------------------------------------- whitening


@pytest.mark.parametrize("values", [[9.0, 4, 1, 0.5, 0.1], [3.0, 3, 3, 1], [2.0, 2, 2], [1e9, 1, 1e-6, 0], [5.0]])
def test_components_equal_the_dense_decomposition(values):
    turn, _ = np.linalg.qr(np.random.default_rng(8).standard_normal((len(values),) * 2))
    a = turn * values @ turn.T
    found, vectors = spectral.leading_components((a + a.T) / 2, 4)
    assert found == pytest.approx(sorted(values, reverse=True)[:4], abs=1e-14 * max(values))
    assert np.abs(a @ vectors - vectors * found).max() < 1e-13 * max(values)
    assert np.abs(vectors.T @ vectors - np.eye(len(found))).max() < 1e-13


def test_whitening_equals_brute_force(spark, tmp_path):
    rows = made_up_vectors(150, 12)
    data = write(spark, tmp_path, "embeddings", rows + ODD_VECTORS, "vec_id long, embedding array<double>, label int")
    x = {i: np.floor(256 * np.array(v)).astype(int) for i, v, _ in rows}
    distinct = np.unique(np.array(list(x.values())), axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(distinct.T, bias=True))
    found = jobs.whitened_vectors(spark, data).collect()
    assert sorted((r["vec_id"], r["component"]) for r in found) == sorted((i, k) for i in x for k in (1, 2, 3, 4))
    signs = {}
    for r in found:
        k = -r["component"]
        want = (x[r["vec_id"]] - sums / n) @ vectors[:, k] / np.sqrt(values[k])
        sign = signs.setdefault(k, np.sign(want * r["whitened"]))
        assert r["whitened"] == pytest.approx(sign * want, abs=1e-9)
        assert r["n"] == n and r["deviation"] == sum(int(d) ** 2 for d in n * x[r["vec_id"]] - sums)
        assert r["explained"] == pytest.approx(values[k] / values.sum()) and r["identity_error"] < 1e-9


def test_whitening_without_variance_or_rows(spark):
    same = spark.createDataFrame([(1, [0.5, 0.25]), (2, [0.5, 0.25])], "vec_id long, embedding array<double>")
    rows, fitted = whitening.whiten_vectors(same)
    assert [(r["whitened"], int(r["deviation"])) for r in rows.collect()] == [([], 0), ([], 0)] and fitted.n == 1
    assert whitening.whiten_vectors(same.limit(0))[0].count() == 0
    line = spark.createDataFrame([(i, [i / 256, 0.0]) for i in range(4)], "vec_id long, embedding array<double>")
    rows, fitted = whitening.whiten_vectors(line)
    assert len(fitted.explained) == 1 and all(len(r["whitened"]) == 1 for r in rows.collect())
