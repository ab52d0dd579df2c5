"""Near-duplicate and repeated-passage operators against brute force, on made-up rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabreg.llm import phrases, simhash, vector_dedup
from tabreg.llm.components import connected_components, spanning_roots


def smallest_reachable(nodes, links):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_components_of_paths_stars_and_cycles(spark):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(40)] + [(100, x) for x in range(101, 140)] + [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(80)]
    rng.shuffle(links)
    found = connected_components(spark.createDataFrame([*links, (7, 7), (None, 3)], "a long, b long"))
    rows = {r["node"]: r["component"] for r in found.collect()}
    want = smallest_reachable({n for x in links for n in x}, links)
    linked = {n for a, b in links if a != b for n in (a, b)}
    assert rows == {n: c for n, c in want.items() if n in linked}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_spanning_roots_connect_a_block():
    linked = np.zeros((4, 4), dtype=bool)
    linked[0, 1] = linked[2, 1] = linked[3, 3] = True
    left, right = spanning_roots(linked)
    assert left.tolist() == [0, -1, 0, 3] and right.tolist() == [-1, 0, -1, 3]


@pytest.mark.parametrize("tile", [2048, 8])
def test_simhash_links_connect_all_close_fingerprints(spark, tile):
    rng = np.random.default_rng(5)
    centres = rng.integers(0, 1 << 63, 60, dtype=np.uint64)
    near = [int(c) ^ sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 6), replace=False)) for c in centres for _ in range(12)]
    prints = sorted({int(x) for x in centres} | set(near) | {0, (1 << 64) - 1})
    rows = simhash.near_links(spark.createDataFrame([(p - (1 << 64) if p >> 63 else p,) for p in prints], "print long"), distance=4, tile=tile).collect()
    links = [(r["a"] % (1 << 64), r["b"] % (1 << 64)) for r in rows]
    true = [(a, b) for i, a in enumerate(prints) for b in prints[i + 1 :] if (a ^ b).bit_count() <= 4]
    assert smallest_reachable(prints, links) == smallest_reachable(prints, true)


def test_simhash_groups_with_odd_rows(spark):
    text = " ".join(f"w{i}" for i in range(300))
    rows = [(5, text), (3, text.upper()), (9, text + " more"), (4, None), (8, " \n"), (7, "other words here"), (7, "other words here"), (None, "alone")]
    out = simhash.simhash_groups(spark.createDataFrame(rows, "doc_id long, text string").withColumn("fingerprint", F.lit("clash")))
    found = sorted((r["doc_id"] or -1, r["fingerprint"], r["component_id"]) for r in out.collect())
    assert [(i, c) for i, _, c in found] == [(-1, None), (3, 3), (4, 4), (5, 3), (7, 7), (7, 7), (8, 4), (9, 3)]
    assert {p for i, p, _ in found if i in (4, 8)} == {"0" * 16}
    assert simhash.simhash_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_vectors_link_by_cosine(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(60, 16))
    vectors = np.vstack([base, base[:30] + rng.normal(size=(30, 16)) * rng.uniform(0.05, 0.6, (30, 1)), base[:5], base[:5] * 3]).tolist()
    ids = list(range(10, 10 + len(vectors)))
    odd = [(1, None), (2, [0.0] * 16), (3, [float("nan")] * 16), (4, [1.0, 2.0]), (5, [2.0, 4.0]), (None, vectors[0]), (6, [None, 1.0]), (7, [])]
    df = spark.createDataFrame([*zip(ids, vectors), *odd], "vec_id long, embedding array<double>")
    rows = {r["vec_id"]: r for r in vector_dedup.link_vectors(df).collect()}
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.9
    links = [(ids[i], ids[j]) for i, j in np.argwhere(close) if i != j]
    want = smallest_reachable(ids, links)
    for i, x in enumerate(ids):
        assert rows[x]["n_links"] == close[i].sum() - 1
        assert rows[x]["component_id"] == want[x] and rows[x]["kept"] == (want[x] == x)
    assert rows[4]["component_id"] == rows[5]["component_id"] == 4 and rows[5]["n_links"] == 1
    assert all(rows[x]["n_links"] == 0 and rows[x]["component_id"] == x for x in (None, 1, 2, 3, 6, 7))
    assert vector_dedup.link_vectors(df.limit(0)).count() == 0


def kept_words(docs, window):
    """Brute force over windows as tuples of words, in order of id."""
    seen, out = set(), {}
    for i, text in sorted(docs):
        words = (text or "").split()
        covered = [False] * len(words)
        for s in range(len(words) - window + 1):
            key = tuple(words[s : s + window])
            if key in seen:
                covered[s : s + window] = [True] * window
            seen.add(key)
        out[i] = " ".join(w for w, c in zip(words, covered) if not c)
    return out


def test_repeated_passages_match_brute_force(spark):
    rng = random.Random(2)

    def line(n):
        return " ".join(rng.choice("abcdefgh") + rng.choice("xyz") for _ in range(n))

    shared = [line(n) for n in (19, 20, 21, 60, 200)]
    docs = [(i, "\n".join(rng.choice([line(rng.randrange(1, 50)), rng.choice(shared)]) for _ in range(rng.randrange(1, 7)))) for i in range(120)]
    docs += [(500, None), (501, ""), (502, "a " * 400), (503, "one"), (504, shared[3] + " é " + shared[3])]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    rows = {r["doc_id"]: r for r in phrases.remove_repeated_passages(df).collect()}
    want = kept_words(docs, 20)
    for i, text in docs:
        n = len((text or "").split())
        assert (rows[i]["n_words"], rows[i]["n_removed"], rows[i]["text"]) == (n, n - len(want[i].split()), want[i])
    again = phrases.remove_repeated_passages(spark.createDataFrame([(None, shared[3]), (1, shared[3]), (1, shared[3])], "doc_id long, text string"))
    assert sorted((r["doc_id"] or 0, r["n_removed"]) for r in again.collect()) == [(0, 0), (1, 60), (1, 60)]
