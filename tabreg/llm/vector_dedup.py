"""Near-duplicate embeddings: spherical k-means cells and blocked cosine products."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabreg.llm.components import connected_components, spanning_roots
from tabreg.session import work_dir

CELL_ROWS = 1000  # vectors aimed at per cell
MAX_CELLS = 4096  # bounds the centres that every task receives
SAMPLE_PER_CELL = 40  # vectors per cell that the centres are fitted on
TILE = 1024  # vectors of one cell compared by one task


def usable(vector: Column | str) -> Column:
    """Whether a vector has a direction: not NULL, all components finite, not all zero."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(vector, lambda x: F.coalesce((x == x) & (F.abs(x) < float("inf")) & ~F.isnan(x), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def fit_centres(vectors: DataFrame, rows: int, seed: int = 7) -> np.ndarray:
    """Unit centres of spherical k-means, fitted on a sample bounded by the constants above.

    ``vectors`` has an array column ``v``; only vectors of the most frequent length are used.
    """
    cells = int(min(MAX_CELLS, max(1, -(-rows // CELL_ROWS))))
    rate = min(1.0, cells * SAMPLE_PER_CELL / max(rows, 1))
    length = vectors.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if length is None:
        return np.zeros((0, 0))
    sample = vectors.where((F.size("v") == length["n"]) & (F.pmod(F.xxhash64("v"), F.lit(1_000_000)) < rate * 1_000_000))
    sample = sample.select(array_to_vector(F.col("v").cast("array<double>")).alias("features")).persist()
    if cells == 1 or sample.count() < cells:
        centres = np.eye(1, length["n"])
    else:
        centres = np.array(KMeans(k=cells, distanceMeasure="cosine", seed=seed, maxIter=10).fit(sample).clusterCenters())
    sample.unpersist()
    return centres / np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-300)


def nearest_cells(vector: Column | str, centres: np.ndarray, count: int) -> Column:
    """The ``count`` cells nearest to each vector, ascending; vectors of a length that the
    centres do not have share one cell for that length (negative)."""

    @F.pandas_udf("array<int>")
    def nearest(vectors: pd.Series) -> pd.Series:
        out = []
        for v in vectors:
            if len(v) != centres.shape[1]:
                out.append([-len(v)])
            else:
                near = centres @ np.asarray(v, dtype=np.float64)
                out.append(np.sort(np.argpartition(-near, min(count, len(near)) - 1)[:count]).tolist())
        return pd.Series(out)

    return nearest(vector)


def _compare(threshold: float):
    """Links inside one pair of tiles of one cell: per vector, the number of linked vectors
    (copies included) and one link towards the rest of its local group."""

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        cell, i, j = key
        a, b = rows[rows["tile"] == i], rows[rows["tile"] == j]
        unit = [np.array(x["v"].tolist(), dtype=np.float64).reshape(len(x), -1) for x in (a, b)]
        unit = [u / np.linalg.norm(u, axis=1, keepdims=True) for u in (u / np.abs(u).max(axis=1, keepdims=True) for u in unit if len(u))]
        if len(unit) < 2:
            return pd.DataFrame({"rep": [], "links": [], "root": []})
        linked = unit[0] @ unit[1].T >= threshold
        ids = [x["rep"].to_numpy() for x in (a, b)]
        if i == j:
            np.fill_diagonal(linked, True)
        counted = linked.copy()
        if i == j:
            np.fill_diagonal(counted, False)
        x, y = np.nonzero(counted)
        cells = [x["cells"].tolist() for x in (a, b)]
        for p, q in zip(x, y):  # a pair that shares several cells counts in the first one
            if min(set(cells[0][p]) & set(cells[1][q])) != cell:
                counted[p, q] = False
        left, right = spanning_roots(linked)
        out = [pd.DataFrame({"rep": ids[0], "links": counted @ b["copies"].to_numpy(), "root": ids[0][left]})[left >= 0]]
        if i != j:
            out.append(pd.DataFrame({"rep": ids[1], "links": a["copies"].to_numpy() @ counted, "root": ids[0][right]})[right >= 0])
        out = pd.concat(out)
        return out[(out["links"] > 0) | (out["rep"] != out["root"])]

    return compare


def link_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", threshold: float = 0.9, cells_per_vector: int = 4) -> DataFrame:
    """Near-duplicate groups: ``id_col, n_links, component_id, kept`` for every row.

    Rows link if the cosine of their vectors, in double precision, is at least
    ``threshold``. Every vector is compared inside its ``cells_per_vector`` nearest
    cells, so a link is missed only where two vectors share none of them. Vectors
    without a direction and rows without an id link with nothing: they have 0 links and
    their own id as component. ``kept`` marks the row of the smallest id of a group.
    Identical vectors are compared once and counted as often as they occur.
    """
    work_dir(vectors.sparkSession)
    rows = vectors.select(F.col(id_col).alias("id"), F.when(F.col(id_col).isNotNull() & usable(vector_col), F.col(vector_col)).alias("v"))
    key = [F.xxhash64("v").alias("k1"), F.xxhash64(F.lit(1), "v").alias("k2")]
    distinct = rows.where("v is not null").groupBy(*key).agg(F.min("id").alias("rep"), F.count("*").alias("copies"), F.first("v").alias("v")).checkpoint()
    n = distinct.count()
    centres = fit_centres(distinct.select("v"), n)
    placed = distinct.select("rep", "copies", "v", nearest_cells("v", centres, cells_per_vector).alias("cells"))
    placed = placed.select("*", F.explode("cells").alias("cell")).checkpoint()
    tiles = placed.groupBy("cell").agg(F.ceil(F.count("*") / TILE).alias("tiles"))  # at most MAX_CELLS rows and one per odd length
    dealt = placed.join(tiles, "cell").withColumn("tile", F.pmod(F.xxhash64("rep"), "tiles"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)))
    dealt = dealt.withColumns({"i": F.least("tile", "other"), "j": F.greatest("tile", "other")})
    found = dealt.groupBy("cell", "i", "j").applyInPandas(_compare(threshold), "rep long, links long, root long").checkpoint()
    links = found.groupBy("rep").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select("rep", "root"))
    named = distinct.select("k1", "k2", "rep", "copies").join(links, "rep", "left").join(groups.withColumnRenamed("node", "rep"), "rep", "left")
    named = named.select("k1", "k2", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "rep").alias("component_id"))
    rows = rows.select("id", F.when(F.col("v").isNotNull(), key[0]).alias("k1"), F.when(F.col("v").isNotNull(), key[1]).alias("k2"))
    out = rows.join(named, ["k1", "k2"], "left").select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
    return out.withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True)))
