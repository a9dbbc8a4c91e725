"""Whitening of embeddings: coordinates along the directions of greatest variance, each scaled to variance one.

The directions are the right singular vectors of the centred rows X, found by Golub-Kahan-Lanczos
bidiagonalisation.  Its two products Xv and Xᵀu run over the table, one job for each step, and only
vectors as long as one embedding reach the driver.  The long left vectors are never stored: each lies in
the range of X, so u = Xc for a short c.  Both sides are kept orthogonal to all their earlier vectors, and
the singular value decomposition of the small bidiagonal matrix gives the components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .work import store

#: Entries become whole numbers: this many steps for each unit, from this origin.
STEPS, ORIGIN = 64, 1_000_000
#: Remaining error, as a share of the greatest singular value, at which the components count as found.
ERROR = 1e-13
#: Rows that are multiplied at once.
BLOCK = 8_192


def matrices(batch: pa.RecordBatch, column: str = "x") -> Iterator[np.ndarray]:
    """The vectors of a batch as matrices of at most ``BLOCK`` rows."""
    for at in range(0, len(batch), BLOCK):
        part = batch[column][at : at + BLOCK]
        yield np.asarray(part.flatten()).reshape(len(part), -1)


def total(points: DataFrame, compute: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum over all rows of ``points`` of what ``compute`` returns for a matrix of them, one vector."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [compute(m) for batch in batches for m in matrices(batch)]
        if sums:
            value = np.sum(sums, axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(value), dtype=np.int32)), pa.array(value)], ["place", "value"])

    rows = points.select("x").mapInArrow(partial, f"place int, value {kind}").groupBy("place").agg(F.sum("value").alias("value")).collect()
    return np.array([r["value"] for r in sorted(rows)])


def bidiagonalise(multiply: Callable[[np.ndarray], tuple[float, np.ndarray]], width: int, wanted: int, seed: int = 11) -> tuple[np.ndarray, np.ndarray]:
    """The greatest ``wanted`` singular values of X and its right singular vectors, as columns.

    ``multiply(c)`` returns the squared length of u = Xc and the product Xᵀu.  Fewer come back if X has a lower rank.
    """
    v = np.random.default_rng(seed).normal(size=width)
    right, left, products = [v / np.linalg.norm(v)], [], []
    diagonal, beside = [], []
    while True:
        c = right[-1] - (beside[-1] * left[-1] if beside else 0)
        for _ in range(2 if left else 0):  # u = Xc becomes orthogonal to every earlier u, whose Xᵀu is known
            c = c - np.array(left).T @ (np.array(products) @ c)
        square, back = multiply(c)
        alpha = np.sqrt(square)
        if alpha <= 1e-9 * max(diagonal, default=0) or alpha == 0:
            break
        diagonal.append(alpha)
        left.append(c / alpha)
        products.append(back / alpha)
        rest = products[-1] - alpha * right[-1]
        for _ in range(2):
            rest = rest - np.array(right).T @ (np.array(right) @ rest)
        beta = np.linalg.norm(rest)
        p, values, q = np.linalg.svd(np.diag(diagonal) + np.diag(beside, 1))
        found = min(wanted, len(values))
        if len(right) == width or beta <= ERROR * values[0] or (len(values) > wanted and (beta * np.abs(p[-1, :found])).max() <= ERROR * values[0]):
            break
        beside.append(beta)
        right.append(rest / beta)
    if not diagonal:
        return np.zeros(0), np.zeros((width, 0))
    steps = len(diagonal)
    values, q = np.linalg.svd(np.diag(diagonal) + np.diag(beside[: steps - 1], 1))[1:]
    basis = np.array(right[:steps]).T @ q.T
    found = int((values[:wanted] > 1e-9 * values[0]).sum())
    return values[:found], basis[:, :found]


def squares(distance: np.ndarray) -> pa.Array:
    """Exact sums of squares of whole numbers by row; null where one exceeds 64 bits."""
    if np.abs(distance.astype(float)).max(initial=0) ** 2 * distance.shape[1] < 2**62:
        return pa.array((distance**2).sum(1))
    exact = [sum(v * v for v in row) for row in distance.tolist()]
    return pa.array([v if v < 2**63 else None for v in exact], pa.int64())


def whiten(vectors: DataFrame, components: int = 16, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """(vec_id, n, deviation, whitened, explained, identity_error) for every vector without null or non-finite entries.

    The components are fitted to the ``n`` distinct vectors after rounding down to steps of 1/64, so copies
    don't weigh more.  ``whitened`` and ``explained`` are arrays with one entry for each component: the
    coordinate, and the component's share of all variance.  ``deviation`` is the exact squared distance from
    the mean, times n², null if it exceeds 64 bits; ``identity_error`` is how far the covariance of the
    whitened fit list is from the identity.  Directions without variance are no components.  Vectors of
    different lengths are whitened apart, each length with its own components.  An empty table gives an empty one.
    """
    v = F.col(embedding)
    sound = F.coalesce(F.forall(v, lambda c: F.coalesce((F.abs(c) < float("inf")) & ~F.isnan(c), F.lit(False))), F.lit(False))
    steps = F.transform(v, lambda c: F.floor(c.cast("double") * STEPS) + ORIGIN)
    rows = store(vectors.where(sound).select(F.col(vec_id).alias("vec_id"), steps.alias("x")), "steps")
    schema = f"vec_id {rows.schema['vec_id'].dataType.simpleString()}, n long, deviation long, whitened array<double>, explained array<double>, identity_error double"
    distinct = store(rows.select("x").distinct(), "fit-list")
    widths = [(r["width"], r["count"]) for r in distinct.groupBy(F.size("x").alias("width")).count().orderBy("width").collect()]
    result = rows.sparkSession.createDataFrame([], schema)
    for width, n in widths:
        own = F.size("x") == width
        result = result.union(_whiten_width(rows.where(own), distinct.where(own), width, n, components, schema))
    return result


def _whiten_width(rows: DataFrame, points: DataFrame, width: int, n: int, components: int, schema: str) -> DataFrame:
    sums = total(points, lambda x: x.sum(0), "long") if width else np.zeros(0, np.int64)
    mean = sums / n

    def product(c: np.ndarray) -> tuple[float, np.ndarray]:
        def both(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            u = centred @ c
            return np.append(centred.T @ u, u @ u)

        found = total(points, both)
        return float(found[-1]), found[:-1]

    values, basis = bidiagonalise(product, width, components) if width else (np.zeros(0), np.zeros((0, 0)))
    scaled = basis / (values / np.sqrt(n))
    explained, error = np.zeros(0), 0.0
    if len(values):
        spread = total(points, lambda x: np.append(((x - mean) @ scaled).T @ ((x - mean) @ scaled), ((x - mean) ** 2).sum()))
        explained = values**2 / spread[-1]
        error = float(np.abs(spread[:-1].reshape(len(values), -1) / n - np.eye(len(values))).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for x in matrices(batch):
                white = (x - mean) @ scaled
                lists = lambda m: pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * len(values), pa.array(m.ravel(), pa.float64()))
                yield pa.RecordBatch.from_arrays(
                    [batch["vec_id"][at : at + len(x)], pa.array(np.full(len(x), n)), squares(n * x - sums), lists(white), lists(np.tile(explained, len(x))), pa.array(np.full(len(x), error))],
                    ["vec_id", "n", "deviation", "whitened", "explained", "identity_error"])
                at += len(x)

    return rows.mapInArrow(project, schema)
