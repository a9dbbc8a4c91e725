"""SimHash fingerprints of word shingles, linked exactly through vantage-point trees.

Fingerprints are compared by Hamming distance.  A tree of vantage points, fitted on a bounded sample of
them, deals all fingerprints into shards: inside or outside a ball around each point.  By the triangle
inequality a partner of an inner fingerprint lies at most ``max_bits`` beyond the ball, so only the
outer fingerprints in that rim also go inside, and every pair within ``max_bits`` meets in some shard.
Each shard is split the same way again and the small leaves are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import connected_components, merge_labels
from .work import store

#: Fingerprints from which the tree is fitted, and how many of all fingerprints a shard should hold.
SAMPLE, SHARD_ROWS = 65_536, 8_192
#: Fingerprints that are compared in full, and shingles that are counted at once.
LEAF_ROWS, BLOCK = 512, 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The signed 64-bit SimHash of one text; null and texts without words give 0."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, BLOCK):
        part = words[at : at + BLOCK + shingle_words - 1]
        shingles = map(b" ".join, zip(*[part[i:] for i in range(shingle_words)])) if len(part) >= shingle_words else [b" ".join(part)]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """SimHash of a text column as a signed long; ASCII letters are lower-cased, words end at ASCII white space."""

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return hashed(text)


def distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b)


class Ball:
    """One node: the vantage point, its radius and what lies inside and outside; leaves carry a number."""

    __slots__ = ("point", "radius", "inside", "outside", "leaf")


def grow(points: np.ndarray, leaf_rows: int, reach: int, numbers: Iterator[int]) -> Ball:
    """A vantage-point tree over ``points`` (unsigned, distinct) with leaves of at most ``leaf_rows`` where balls separate them.

    Of some candidate points and radii the split that leaves the fewest pairs to compare is taken; points
    so close together that no split saves a tenth of them stay in one leaf.
    """
    node = Ball()
    node.leaf = -1
    best = (0.9, None, None)
    if len(points) > leaf_rows:
        for point in points[:: max(1, len(points) // 16)][:16]:
            within = np.cumsum(np.bincount(distance(points, point), minlength=65 + reach)) / len(points)
            pairs = within[reach : 65 + reach] ** 2 + (1 - within[:65]) ** 2
            if pairs.min() < best[0]:
                best = (pairs.min(), point, int(pairs.argmin()))
    if best[1] is None:
        node.leaf = next(numbers)
        return node
    _, node.point, node.radius = best
    d = distance(points, node.point)
    node.inside = grow(points[d <= node.radius + reach], leaf_rows, reach, numbers)
    node.outside = grow(points[d > node.radius], leaf_rows, reach, numbers)
    return node


def deal(node: Ball, points: np.ndarray, index: np.ndarray, reach: int) -> Iterator[tuple[int, np.ndarray]]:
    """(leaf, positions in ``points``) such that two points within ``reach`` bits share a leaf."""
    if not len(index):
        return
    if node.leaf >= 0:
        yield node.leaf, index
        return
    d = distance(points[index], node.point)
    yield from deal(node.inside, points, index[d <= node.radius + reach], reach)
    yield from deal(node.outside, points, index[d > node.radius], reach)


def link_shard(points: np.ndarray, max_bits: int) -> np.ndarray:
    """For each of the distinct ``points`` the position of its class's first member, linking all pairs within ``max_bits``."""
    label = np.arange(len(points))
    tree = grow(points, LEAF_ROWS, max_bits, iter(range(len(points) + 1)))
    for _, index in deal(tree, points, label.copy(), max_bits):
        own = points[index]
        for at in range(0, len(own), LEAF_ROWS):
            a, b = np.nonzero(distance(own[at : at + LEAF_ROWS, None], own[None, at:]) <= max_bits)
            label = merge_labels(label, index[a + at], index[b + at])
    return label


def link_fingerprints(fingerprints: DataFrame, max_bits: int = 2) -> DataFrame:
    """(node, component) for the distinct values of ``fingerprint`` that have a partner within ``max_bits`` bits."""
    total = fingerprints.count()
    sample = fingerprints.orderBy(F.xxhash64("fingerprint")).limit(SAMPLE).toPandas()["fingerprint"].to_numpy(np.int64).view(np.uint64)
    tree = grow(sample, max(64, len(sample) * SHARD_ROWS // max(total, 1)), max_bits, iter(range(SAMPLE)))

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            points = batch["fingerprint"].to_numpy(np.int64)
            for leaf, index in deal(tree, points.view(np.uint64), np.arange(len(points)), max_bits):
                yield pd.DataFrame({"shard": leaf, "fingerprint": points[index]})

    def link(shard: pd.DataFrame) -> pd.DataFrame:
        points = np.sort(shard["fingerprint"].to_numpy(np.int64))
        first = link_shard(points.view(np.uint64), max_bits)
        linked = first != np.arange(len(points))
        return pd.DataFrame({"a": points[linked], "b": points[first[linked]]})

    dealt = fingerprints.mapInPandas(route, "shard int, fingerprint long")
    return connected_components(dealt.groupBy("shard").applyInPandas(link, "a long, b long"))


def near_duplicates(fingerprinted: DataFrame, max_bits: int = 2, doc_id: str = "doc_id") -> DataFrame:
    """(fingerprint, component_id, component) for a stored table with ``fingerprint``: the smallest ``doc_id`` reachable by links.

    ``component`` is the group's own name, which no other group has even where documents share an id.

    Equal texts share a fingerprint and are compared once.  Null ids never become a component's id
    unless the whole component has none.  An empty table gives an empty one.
    """
    distinct = store(fingerprinted.groupBy("fingerprint").agg(F.min(doc_id).alias("first_id")), "fingerprints")
    classes = link_fingerprints(distinct.select("fingerprint"), max_bits)
    member = distinct.join(classes, distinct["fingerprint"] == classes["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    least = member.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return member.join(least, "component").select("fingerprint", "component_id", "component")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest ``doc_id``.

    Rows that repeat an id and a fingerprint count as one, and so do a group's other texts with that id.  Of a
    group whose ids are all null, one row for each fingerprint stays.  Columns may have any names.
    """
    marked = store(docs.select(F.struct("*").alias("row"), "doc_id", simhash(F.col("text"), shingle_words).alias("fingerprint")), "fingerprinted")
    groups = near_duplicates(marked.select("doc_id", "fingerprint"), max_bits)
    first = marked.select("doc_id", "fingerprint").distinct().join(groups, "fingerprint").where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    named = first.where("doc_id is not null").groupBy("component").agg(F.first("doc_id").alias("id"), F.min("fingerprint").alias("kept")).select("id", "kept")
    keep = named.union(first.where("doc_id is null").select("doc_id", "fingerprint"))
    return (
        marked.join(keep, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("fingerprint") == F.col("kept")), "left_semi")
        .dropDuplicates(["doc_id", "fingerprint"])
        .select("row.*")
    )
