"""Near-duplicate embeddings through an inverted multi-index.

Each half of a vector has a codebook of its own; the product of the two is a grid of cells, and every
vector is filed in the cell of its nearest codewords.  A vector looks up cells in the order of their
distance (the sum over both halves) until the target recall is reached, and every vector found there is
verified by its cosine in double precision.

How far to look is measured, not guessed: sampled vectors get partners at exactly the threshold, and the
distance covers the wanted share of the partners' cells.  Closer partners are found more often still.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components, merge_labels
from .work import store

#: Vectors from which codebooks and the lookup distance are fitted, and vectors that a cell should hold.
SAMPLE, CELL_ROWS = 20_000, 256
#: Vectors of one side that are compared at once; larger cells are cut into blocks of this size.
BLOCK_ROWS = 2_000


def unit(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors.to_numpy()).astype(np.float64)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def codebook(points: np.ndarray, size: int, rng: np.random.Generator, passes: int = 12) -> np.ndarray:
    """Codewords by k-means; a codeword that loses all its points stays where it was."""
    words = points[rng.choice(len(points), size, replace=False)].copy()
    for _ in range(passes):
        near = distances(points, words).argmin(1)
        count = np.bincount(near, minlength=size)
        for d in range(points.shape[1]):
            total = np.bincount(near, points[:, d], size)
            words[:, d] = np.where(count > 0, total / np.maximum(count, 1), words[:, d])
    return words


def distances(points: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Squared distances, each computed alike whatever rows stand beside it."""
    return np.stack([((points - w) ** 2).sum(1) for w in words], 1)


class Grid:
    """The two codebooks and how much farther than its own cell a vector looks."""

    def __init__(self, sample: np.ndarray, total: int, min_cosine: float, recall: float, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.half = sample.shape[1] // 2
        size = int(min(len(sample), 1024, max(1, math.ceil(math.sqrt(total / CELL_ROWS)))))
        self.books = [codebook(sample[:, : self.half], size, rng), codebook(sample[:, self.half :], size, rng)]
        noise = rng.normal(size=sample.shape)
        noise -= (noise * sample).sum(1, keepdims=True) * sample
        partner = min_cosine * sample + math.sqrt(1 - min_cosine**2) * noise / np.maximum(np.linalg.norm(noise, axis=1, keepdims=True), 1e-12)
        (a, b), rows = self.halves(sample), np.arange(len(sample))
        (c, d) = self.halves(partner)
        slack = a[rows, c.argmin(1)] + b[rows, d.argmin(1)] - a.min(1) - b.min(1)
        self.slack = float(np.quantile(slack, recall)) + 1e-9

    def halves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return distances(vectors[:, : self.half], self.books[0]), distances(vectors[:, self.half :], self.books[1])

    def cells(self, vectors: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Each vector's own cell and all cells it looks up, nearest first."""
        width = len(self.books[1])
        for a, b in zip(*self.halves(vectors)):
            i, j = a.argsort(kind="stable"), b.argsort(kind="stable")
            limit = a[i[0]] + b[j[0]] + self.slack
            i, j = i[a[i] + b[j[0]] <= limit], j[b[j] + a[i[0]] <= limit]
            reach = a[i][:, None] + b[j]
            x, y = np.nonzero(reach <= limit)
            order = reach[x, y].argsort(kind="stable")
            yield int(i[0]) * width + int(j[0]), (i[x] * width + j[y])[order]

    def looks_up(self, a: np.ndarray, b: np.ndarray, cell: np.ndarray) -> np.ndarray:
        """Whether vectors with half distances ``a`` and ``b`` look up ``cell``."""
        i, j = np.divmod(cell, len(self.books[1]))
        rows = np.arange(len(a))
        return a[rows, i] + b[rows, j] <= a.min(1) + b.min(1) + self.slack


def similar_vectors(vectors: DataFrame, min_cosine: float = 0.9, recall: float = 0.995, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """(vec_id, n_links, component_id): direct links at ``min_cosine`` or more, and the smallest id reachable by them.

    Vectors that are null, zero, or hold a null or non-finite component link with nothing.  Vectors are
    compared with those of their own length, each length through an index of its own.  Equal vectors are
    compared once and counted as often as they occur.  An empty table gives an empty one.
    """
    v = F.col(embedding)
    sound = F.coalesce(F.forall(v, lambda c: F.coalesce((F.abs(c) < float("inf")) & ~F.isnan(c), F.lit(False))) & F.exists(v, lambda c: c != 0), F.lit(False))
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.when(sound, v).alias("vector"))
    lengths = [r["n"] for r in rows.where("vector is not null").select(F.size("vector").alias("n")).distinct().orderBy("n").collect()]
    result = rows.where("vector is null").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    for length in lengths:
        result = result.union(_similar_of_length(rows.where(F.size("vector") == length), min_cosine, recall))
    return result


def _similar_of_length(rows: DataFrame, min_cosine: float, recall: float) -> DataFrame:
    """``similar_vectors`` for rows (vec_id, vector) of usable vectors of one length."""
    distinct = store(
        rows.groupBy("vector").agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id")).withColumn("node", F.monotonically_increasing_id()),
        "vectors")
    sample = distinct.orderBy(F.xxhash64("vector")).limit(SAMPLE).select("vector").toPandas()["vector"]
    grid = Grid(unit(sample), distinct.count(), min_cosine, recall)

    def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = list(grid.cells(unit(batch["vector"]))) if len(batch) else []
            looked = np.array([len(c) for _, c in found], int)
            yield pd.DataFrame({"node": np.repeat(batch["node"].to_numpy(), looked), "home": np.repeat([h for h, _ in found], looked), "cell": np.concatenate([c for _, c in found] or [np.zeros(0, int)])})

    lookups = store(distinct.mapInPandas(file, "node long, home long, cell long"), "lookups")
    # a crowded cell is cut into blocks on both sides, and every pair of blocks is a task of its own
    sizes = lookups.groupBy("cell").agg(
        F.ceil(F.count_if(F.col("home") == F.col("cell")) / BLOCK_ROWS).cast("int").alias("filed"), F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("asking")).where("filed > 0")
    placed = lookups.join(sizes, "cell").withColumn("mine", F.xxhash64("node"))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    asking = placed.select("cell", "node", "home", F.pmod("mine", "asking").alias("a"), every("filed").alias("f"), F.lit(True).alias("asks"))
    filed = placed.where("home = cell").select("cell", "node", "home", every("asking").alias("a"), F.pmod("mine", "filed").alias("f"), F.lit(False).alias("asks"))
    members = asking.union(filed).join(distinct.select("node", "vector", "copies"), "node")

    def verify(block: pd.DataFrame) -> pd.DataFrame:
        asks = block["asks"].to_numpy(bool)
        nodes, copies, home = (block[c].to_numpy(np.int64) for c in ("node", "copies", "home"))
        q, f = np.flatnonzero(asks), np.flatnonzero(~asks)
        if not len(q) or not len(f):
            return pd.DataFrame({"node": [], "links": [], "peer": []})
        points = unit(block["vector"])
        x, y = np.nonzero(points[q] @ points[f].T >= min_cosine)
        x, y = q[x], f[y]
        x, y = x[nodes[x] != nodes[y]], y[nodes[x] != nodes[y]]
        # the pair is met again from the other side if the filed vector looks up the asking one's cell
        links = np.bincount(x, copies[y], len(block))
        a, b = grid.halves(points[f])
        at = np.searchsorted(f, y)
        once = np.concatenate([~grid.looks_up(a[at[s : s + 100_000]], b[at[s : s + 100_000]], home[x[s : s + 100_000]]) for s in range(0, len(y), 100_000)] or [np.zeros(0, bool)])
        links += np.bincount(y[once], copies[x[once]], len(block))
        order, where = np.unique(nodes, return_inverse=True)
        peer = order[merge_labels(np.arange(len(order)), where[x], where[y])][where]
        hit = (links > 0) | (peer != nodes)
        return pd.DataFrame({"node": nodes[hit], "links": links[hit].astype(np.int64), "peer": peer[hit]})

    found = store(members.groupBy("cell", "a", "f").applyInPandas(verify, "node long, links long, peer long"), "vector-links")
    classes = connected_components(found.select(F.col("node").alias("a"), F.col("peer").alias("b"))).withColumnRenamed("node", "n")
    labelled = distinct.join(classes, F.col("node") == F.col("n"), "left").withColumn("component", F.coalesce("component", "node"))
    least = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    counted = found.groupBy("node").agg(F.sum("links").alias("links"))
    result = labelled.join(least, "component").join(counted, "node", "left").select(F.col("vector").alias("v"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    return rows.join(result, F.col("vector") == F.col("v")).select("vec_id", "n_links", "component_id")
