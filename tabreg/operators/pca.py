"""Principal components of sparse feature vectors too wide for a dense covariance.

Spark ML's ``PCA`` forms the d x d covariance matrix on the driver, which is not
possible when one-hot blocks make d large (one slot per distinct mileage). Here
the leading eigenpairs of the sample covariance C are found by subspace iteration
with Rayleigh-Ritz steps, where every product ``C V`` is one distributed pass:

* identical vectors are first collapsed into one weighted row, so repeated and
  common feature combinations cost one row each;
* each task computes, for its rows, ``t = (x - mu)^T V`` and accumulates
  ``w x t^T`` per touched slot with NumPy; the partial sums are combined by a
  Spark aggregation keyed by slot (map-side combined before the shuffle);
* only d x b numbers (b = block size, a few more than k) reach the driver per
  pass, where the small b x b eigenproblem and a QR step are solved.

The mean is never subtracted from the stored vectors, so they stay sparse.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The columns of a block of rows: entries per row, their slots and values, the rows' weights.
BLOCK = {"lengths": np.int32, "slots": np.int32, "values": np.float64, "weights": np.float64}


@dataclass
class SparsePCA:
    """Fitted components: eigenvalues (descending), unit eigenvectors (d x k, each
    with its largest-magnitude entry positive), the total variance and the mean."""

    eigenvalues: np.ndarray
    components: np.ndarray
    total_variance: float
    mean: np.ndarray
    n: float
    iterations: int

    def explained_variance(self, k: int | None = None) -> np.ndarray:
        vals = self.eigenvalues if k is None else self.eigenvalues[:k]
        return vals / self.total_variance


def collapse_duplicates(df: DataFrame, indices: str = "slot_indices", values: str = "slot_values") -> DataFrame:
    """Identical sparse vectors as one row with a weight; the shuffle is keyed by
    the vector and partially aggregated before it."""
    return df.groupBy(indices, values).agg(F.count(F.lit(1)).cast("double").alias("w"))


def _slot_moments(weighted: DataFrame, indices: str, values: str) -> DataFrame:
    entries = weighted.select(F.col("w"), F.explode(F.arrays_zip(F.col(indices), F.col(values))).alias("e"))
    return entries.groupBy(F.col("e")[indices].alias("slot")).agg(
        F.sum(F.col("w") * F.col("e")[values]).alias("s1"),
        F.sum(F.col("w") * F.col("e")[values] * F.col("e")[values]).alias("s2"),
    )


def _entries(batch: pa.RecordBatch, indices: str, values: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The number of entries of each row, and the slots and values of all rows in one list."""
    lists = batch.column(indices)
    idx, val = (batch.column(c).flatten().to_numpy(zero_copy_only=False) for c in (indices, values))
    return np.diff(lists.offsets.to_numpy()), idx, val


def _row_products(lengths: np.ndarray, idx: np.ndarray, val: np.ndarray, v: np.ndarray) -> np.ndarray:
    """``x^T V`` for every sparse row x."""
    out, filled = np.zeros((len(lengths), v.shape[1])), lengths > 0
    if filled.any():
        starts = (np.cumsum(lengths) - lengths)[filled]
        out[filled] = np.add.reduceat(val[:, None] * v[idx], starts, axis=0)
    return out


def _packed(weighted: DataFrame, indices: str, values: str) -> DataFrame:
    """The weighted rows in blocks of some thousand. Every pass reads them, and to hand them
    over to Python one by one would take longer than to multiply them."""

    def blocks(batches):
        for batch in batches:
            if batch.num_rows:
                columns = [*_entries(batch, indices, values), batch.column("w").to_numpy(zero_copy_only=False)]
                packed = [pa.array([c.astype(t).tobytes()], pa.binary()) for c, t in zip(columns, BLOCK.values())]
                yield pa.RecordBatch.from_arrays(packed, list(BLOCK))

    return weighted.mapInArrow(blocks, ", ".join(f"{c} binary" for c in BLOCK))


def _times_covariance(packed: DataFrame, basis: np.ndarray, mean: np.ndarray, n: float) -> np.ndarray:
    """One distributed pass computing C @ basis for a d x b basis."""
    spark = packed.sparkSession
    d, b = basis.shape
    shared = spark.sparkContext.broadcast((basis, mean @ basis))
    names = [f"y{j}" for j in range(b)]

    def partial_products(batches):
        v, mv = shared.value
        summed, met, tw = np.zeros((d, b)), np.zeros(d, bool), np.zeros(b)
        for block in (row for batch in batches for row in zip(*batch.columns)):
            lengths, idx, val, w = (np.frombuffer(c.as_buffer(), t) for c, t in zip(block, BLOCK.values()))
            t = _row_products(lengths, idx, val, v) - mv  # (x - mu)^T V for every row
            tw += w @ t
            if not len(idx):
                continue
            order = np.argsort(idx, kind="stable")
            row_of, slots = np.repeat(np.arange(len(w)), lengths)[order], idx[order]
            starts = np.flatnonzero(np.r_[True, slots[1:] != slots[:-1]])
            summed[slots[starts]] += np.add.reduceat((w[row_of] * val[order])[:, None] * t[row_of], starts, axis=0)
            met[slots[starts]] = True
        # Slot -1 carries sum(w t), needed for the mean term.
        found = np.flatnonzero(met)
        columns = np.vstack([tw, summed[found]]).T.copy()
        yield pa.RecordBatch.from_arrays([pa.array(np.r_[-1, found].astype(np.int32)), *map(pa.array, columns)], ["slot", *names])

    sums = (
        packed.mapInArrow(partial_products, ", ".join(["slot int", *[f"{c} double" for c in names]]))
        .groupBy("slot")
        .agg(*[F.sum(c).alias(c) for c in names])
        .toArrow()
    )
    y = np.zeros((d, b))
    tw = np.zeros(b)
    if sums.num_rows:
        slots, *columns = (sums.column(c).to_numpy() for c in ["slot", *names])
        mat = np.column_stack(columns)
        head = slots < 0
        if head.any():
            tw = mat[head].sum(axis=0)
        y[slots[~head]] = mat[~head]
    shared.unpersist()
    return (y - np.outer(mean, tw)) / (n - 1.0)


def fit_sparse_pca(
    df: DataFrame,
    size: int,
    k: int,
    indices: str = "slot_indices",
    values: str = "slot_values",
    oversample: int = 15,
    tol: float = 1e-10,
    max_iter: int = 500,
    seed: int = 7,
) -> SparsePCA:
    """Leading ``k`` eigenpairs of the sample covariance (divisor n - 1) of sparse
    vectors of length ``size``, stored as index and value arrays.

    The driver and every task hold ``size`` times ``k + oversample`` numbers. Raises an
    error if the components have not settled after ``max_iter`` passes."""
    b = min(size, k + oversample)
    # With a block's rare slots in one partition each, no pass sums up every slot in every task.
    weighted = collapse_duplicates(df, indices, values).repartition(F.array_max(indices)).persist()
    moments = _slot_moments(weighted, indices, values).collect()
    n = float(weighted.agg(F.sum("w")).collect()[0][0] or 0.0)
    if n < 2:
        weighted.unpersist()
        raise ValueError("PCA needs at least two rows")
    packed = _packed(weighted, indices, values).persist()
    packed.count()
    weighted.unpersist()
    s1 = np.zeros(size)
    s2 = np.zeros(size)
    for r in moments:
        s1[r["slot"]] = r["s1"]
        s2[r["slot"]] = r["s2"]
    mean = s1 / n
    variances = np.maximum(s2 - n * mean * mean, 0.0) / (n - 1.0)
    total = float(variances.sum())

    rng = np.random.default_rng(seed)
    basis, _ = np.linalg.qr(rng.standard_normal((size, b)))
    previous = None
    iterations = 0
    theta = np.zeros(b)
    vectors = basis
    for iterations in range(1, max_iter + 1):
        z = _times_covariance(packed, basis, mean, n)
        h = basis.T @ z
        h = (h + h.T) / 2.0
        theta, s = np.linalg.eigh(h)
        order = np.argsort(theta)[::-1]
        theta, s = theta[order], s[:, order]
        vectors = basis @ s
        top = theta[:k]
        if previous is not None and np.all(np.abs(top - previous) <= tol * np.maximum(np.abs(top), tol * total)):
            break
        previous = top
        basis, _ = np.linalg.qr(z @ s)
    else:
        packed.unpersist()
        raise RuntimeError(f"the components did not converge within {max_iter} passes; raise max_iter or oversample")
    packed.unpersist()
    comps = vectors[:, :k].copy()
    for j in range(comps.shape[1]):
        pivot = np.argmax(np.abs(comps[:, j]))
        if comps[pivot, j] < 0:
            comps[:, j] = -comps[:, j]
    return SparsePCA(theta[:k].copy(), comps, total, mean, n, iterations)


def project(df: DataFrame, model: SparsePCA, keep: list[str], names: list[str], indices: str = "slot_indices", values: str = "slot_values") -> DataFrame:
    """Uncentred projection ``v_i . x`` of every row onto the fitted components."""
    spark = df.sparkSession
    shared = spark.sparkContext.broadcast(model.components[:, : len(names)])
    fields = [df.schema[c] for c in keep]
    schema = T.StructType(fields + [T.StructField(c, T.DoubleType()) for c in names])

    def projections(batches):
        comps = shared.value
        for batch in batches:
            out = _row_products(*_entries(batch, indices, values), comps)
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in keep], *map(pa.array, out.T.copy())], [*keep, *names])

    return df.select(*keep, indices, values).mapInArrow(projections, schema)
