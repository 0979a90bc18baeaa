"""Whitening embeddings: components without correlation and with equal variance.

Spark sums up the vectors and then the products of their centred entries, one matrix per task;
only sums whose size depends on the dimensions reach the driver. There the eigenvectors of the
covariance are first computed in single precision, which is fast for many dimensions. Each step
of iterative refinement by Ogita and Aishima then measures how far the vectors are from being
orthogonal and from diagonalising the covariance, and corrects both by matrix products in double
precision, which about doubles the number of right digits. Eigenvalues too close for this are
treated as a cluster: the covariance within its vectors' span is a small problem of its own,
which is solved directly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

MAX_STEPS = 12
#: Eigenvalues nearer than so many times the present error form a cluster; with fewer, a step could overshoot.
CLUSTER_GAP = 1000
#: Rows whose products are summed up at once.
BLOCK_ROWS = 8192


@dataclass(frozen=True)
class Moments:
    """Number, sums by dimension and covariance (divisor n) of some vectors."""

    n: int
    sums: np.ndarray
    covariance: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        return self.sums / max(self.n, 1)


@dataclass(frozen=True)
class Whitening:
    """The moments of the fitted vectors, and unit eigenvectors (columns) by falling eigenvalue."""

    moments: Moments
    values: np.ndarray
    vectors: np.ndarray


def is_usable(vector: Column) -> Column:
    """Whether a vector has entries and all of them are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def _blocks(batches: Iterator[pa.RecordBatch], dims: int) -> Iterator[np.ndarray]:
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_ROWS):
            yield batch["vector"].slice(start, BLOCK_ROWS).flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def _task_sums(batches: Iterator[pa.RecordBatch], dims: int, mean: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """One row for each dimension: the task's sum, and of centred vectors the sums of products with all dimensions."""
    n, sums, products = 0, np.zeros(dims), np.zeros((dims, dims) if mean is not None else (dims, 0))
    for block in _blocks(batches, dims):
        centred = block if mean is None else block - mean
        n += len(block)
        sums += centred.sum(axis=0)
        if mean is not None:
            products += centred.T @ centred
    if n:
        columns = [np.arange(dims), np.full(dims, n), sums]
        yield pa.RecordBatch.from_arrays(
            [*map(pa.array, columns), pa.array(list(products), pa.list_(pa.float64()))], names=["i", "n", "total", "products"]
        )


def _gathered(vectors: DataFrame, dims: int, mean: np.ndarray | None = None) -> tuple[int, np.ndarray, np.ndarray]:
    """The sums of all tasks. They are added up in Spark; dims rows reach the driver."""
    schema = "i bigint, n bigint, total double, products array<double>"
    rows = vectors.mapInArrow(partial(_task_sums, dims=dims, mean=mean), schema)
    by_row = rows.groupBy("i").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    found = sorted(by_row.collect())
    products = np.zeros((dims, dims))
    if mean is not None:
        entries = rows.select("i", F.posexplode("products").alias("j", "product")).filter("i <= j")
        for i, row in entries.groupBy("i", "j").agg(F.sum("product").alias("p")).groupBy("i").agg(
            F.sort_array(F.collect_list(F.struct("j", "p")))["p"]
        ).collect():
            products[i, i:] = products[i:, i] = row
    return found[0].n if found else 0, np.array([r.total for r in found] or [0.0] * dims), products


def fit_moments(vectors: DataFrame, dims: int) -> Moments:
    """The moments of the column ``vector``: usable arrays of ``dims`` doubles.

    Vectors are centred before they are multiplied, so a large common offset costs no digits.
    """
    n, sums, _ = _gathered(vectors, dims)
    mean = sums / max(n, 1)
    _, rest, products = _gathered(vectors, dims, mean)
    rest = rest / max(n, 1)  # what rounding left in the mean
    return Moments(n, sums, products / max(n, 1) - np.outer(rest, rest))


def refined_eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues in falling order and unit eigenvectors (columns) of a symmetric matrix, in double precision."""
    scale = np.abs(matrix).max(initial=0.0) or 1.0
    a = (matrix + matrix.T) / (2 * scale)
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.float64)
    norm, unit = np.linalg.norm(a, 2), np.eye(len(a))
    best, best_error = x, np.inf
    for _ in range(MAX_STEPS):
        gram_error = unit - x.T @ x
        product = x.T @ (a @ x)
        values = np.diag(product) / (1 - np.diag(gram_error))
        off = product - np.diag(values)
        error = np.linalg.norm(off, 2) + norm * np.linalg.norm(gram_error, 2)
        if not error < best_error / 2:
            break
        best, best_error = x, error
        close = CLUSTER_GAP * error
        gaps = values[None, :] - values[:, None]
        near = np.abs(gaps) <= close
        step = np.where(near, gram_error / 2, (product + values[None, :] * gram_error) / np.where(near, 1.0, gaps))
        x = x + x @ step
        order = np.argsort(values, kind="stable")
        x, values = x[:, order], values[order]
        # Clusters: neighbours in order whose values the step could not tell apart.
        ends = np.flatnonzero(np.diff(values) > close) + 1
        for begin, end in zip(np.r_[0, ends], np.r_[ends, len(a)], strict=True):
            if end - begin > 1:
                span = np.linalg.qr(x[:, begin:end])[0]
                middle = values[begin:end].mean()
                inner = span.T @ (a @ span - middle * span)
                x[:, begin:end] = span @ np.linalg.eigh((inner + inner.T) / 2)[1]
        x += x @ (unit - x.T @ x) / 2  # large steps between close values leave the vectors slightly askew
    x = best / np.linalg.norm(best, axis=0)
    values = np.einsum("ij,ij->j", x, a @ x)
    order = np.argsort(-values, kind="stable")
    return values[order] * scale, x[:, order]


def fit_whitening(vectors: DataFrame, dims: int) -> Whitening:
    """Learns the components of the column ``vector``: usable arrays of ``dims`` doubles."""
    moments = fit_moments(vectors, dims)
    return Whitening(moments, *refined_eigenvectors(moments.covariance))


def _project(batches: Iterator[pa.RecordBatch], mean: np.ndarray, weights: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [row for block in _blocks([batch], len(mean)) for row in (block - mean) @ weights]
        yield batch.append_column("whitened", pa.array(found, pa.list_(pa.float64())))


def whiten(vectors: DataFrame, model: Whitening, components: int) -> DataFrame:
    """``vectors`` with ``whitened``: the first components of each, with variance 1 over the fitted vectors.

    A component along which the fitted vectors don't vary, other than by rounding, is 0.
    A column named ``whitened`` is replaced.
    """
    values = model.values[:components]
    least = max(model.values.max(initial=0.0), 0.0) * len(model.values) * np.finfo(float).eps
    scales = np.where(values > least, 1 / np.sqrt(np.where(values > least, values, 1.0)), 0.0)
    kept = vectors.drop("whitened")
    schema = StructType([*kept.schema.fields, StructField("whitened", ArrayType(DoubleType()))])
    return kept.mapInArrow(partial(_project, mean=model.moments.mean, weights=model.vectors[:, :components] * scales), schema)
