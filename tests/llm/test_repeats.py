"""Removal of repeated passages against a brute-force search, over small made-up rows."""

from __future__ import annotations

import random

import numpy as np
import pytest

from siftwork.llm import repeats

rng = random.Random(8)


def noise(n: int) -> str:
    return "".join(rng.choice("abcdefgh é \n") for _ in range(n))


def expected(rows: list[tuple], size: int = 50) -> list[tuple]:
    """Every string of every smaller id is remembered; what it covers goes."""
    out = []
    known: dict[bytes, int] = {}
    for doc_id, text in rows:
        data = (text or "").encode()
        for i in range(len(data) - size + 1):
            if doc_id is not None:
                known[data[i : i + size]] = min(doc_id, known.get(data[i : i + size], doc_id))
    for doc_id, text in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - size + 1):
            if doc_id is not None and known[data[i : i + size]] < doc_id:
                gone[i : i + size] = True
        spans = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        out.append((doc_id, len(data), int(gone.sum()), spans, bytes(np.frombuffer(data, np.uint8)[~gone])))
    return out


def collected(spark, rows):
    frame = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, spans string").repartition(5)
    return [(r["doc_id"], r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in repeats.remove_repeats(frame).collect()]


def in_order(rows):
    return sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1:]))


@pytest.fixture(scope="module")
def rows():
    passages = [noise(n) for n in (49, 50, 51, 60, 90, 400)]
    rows = [(i, "".join(rng.choice([noise(rng.randint(0, 80)), rng.choice(passages)]) for _ in range(rng.randint(1, 8)))) for i in range(120)]
    base = noise(3000)
    rows += [(200 + i, base[: 25 * i] + "X" + base[25 * i :]) for i in range(60)]  # near copies
    rows += [(400 + i, base) for i in range(40)]
    rows += [(600, None), (601, ""), (602, "short"), (603, "short"), (None, base), (None, None), (604, "a" * 5000), (605, "a" * 300 + "b"), (606, "\0" * 70), (607, "\0" * 60)]
    rows += [(7, base), rows[3], (-5, base[100:200])]  # an id twice, a row twice, an id below all others
    return rows


def test_same_bytes_stay_as_by_brute_force(spark, rows):
    assert in_order(collected(spark, rows)) == in_order(expected(rows))


def test_parts_of_long_texts_and_several_buckets(spark, rows, monkeypatch):
    monkeypatch.setattr(repeats, "PART_BYTES", 1_000)
    monkeypatch.setattr(repeats, "BUCKET_BYTES", 100_000)
    assert in_order(collected(spark, rows)) == in_order(expected(rows))


def test_matches_follow_repeated_bytes_and_not_buckets_or_copies(spark, monkeypatch):
    find, found = repeats.find_repeats, []
    monkeypatch.setattr(repeats, "find_repeats", lambda *given: found.append(find(*given)) or found[-1])
    base = noise(3000)
    near = [(i, base[: 100 * i] + "X" + base[100 * i :]) for i in range(20)]
    copies = [(100 + i, near[5][1]) for i in range(30)] + [(200, "short"), (201, "short"), (None, near[5][1])]
    for rows, bucket_bytes in ((near, 10**9), (near, 10_000), (near + copies, 10_000)):
        monkeypatch.setattr(repeats, "BUCKET_BYTES", bucket_bytes)
        assert in_order(collected(spark, rows)) == in_order(expected(rows))
    one_bucket, many_buckets, with_copies = (frame.count() for frame in found)
    assert one_bucket == many_buckets == with_copies > len(near)


def test_empty_table(spark):
    assert collected(spark, []) == []


def test_index_finds_every_string_of_a_smaller_owner():
    texts = [noise(rng.randint(20, 40)).encode()[:40] for _ in range(30)]
    texts += [t[3:] for t in texts[:10]]
    sizes = np.array([len(t) for t in texts])
    owners = np.array([rng.randint(0, 20) for _ in texts])
    rows = np.zeros((len(texts), 48), np.uint8)
    for i, t in enumerate(texts):
        rows[i, : len(t)] = np.frombuffer(t, np.uint8) + 1
    found = repeats.RunLengthIndex(rows, sizes, owners, 16).repeated()
    for i, t in enumerate(texts):
        for j in range(len(t) - 15):
            assert found[i, j] == any(t[j : j + 16] in u and owners[k] < owners[i] for k, u in enumerate(texts))


def test_a_bucket_is_indexed_a_few_anchors_at_a_time(monkeypatch):
    anchors = [f"anchor{i:02}" for i in range(30)]
    texts, places = [], []
    for _ in range(600):
        size = rng.randint(16, 24)
        places.append(rng.randint(size - 16, 8))  # so that every 16 bytes hold the anchor
        around = "".join(rng.choice("ab") for _ in range(size - 8))
        texts.append((around[: places[-1]] + rng.choice(anchors) + around[places[-1] :]).encode())
    segments = np.zeros(len(texts), repeats._SEGMENT)
    segments["size"], segments["anchor"] = [len(t) for t in texts], places
    segments["doc"] = [rng.randint(0, 99) for _ in texts]
    rows = np.zeros((len(texts), 32), np.uint8)
    for i, t in enumerate(texts):
        rows[i, : len(t)] = np.frombuffer(t, np.uint8) + 1
    whole = repeats.RunLengthIndex(rows, segments["size"].astype(np.int64), segments["doc"], 16).repeated()
    assert whole.any()
    indexed = []

    class Watched(repeats.RunLengthIndex):
        def __init__(self, strings, sizes, *rest):
            indexed.append(sizes.sum())
            super().__init__(strings, sizes, *rest)

    monkeypatch.setattr(repeats, "RunLengthIndex", Watched)
    monkeypatch.setattr(repeats, "INDEX_BYTES", 2_000)
    assert (repeats.repeated_strings(rows, segments, 16) == whole).all()
    assert sum(indexed) == segments["size"].sum() and max(indexed) < 4_000
    assert repeats.repeated_strings(rows[:0], segments[:0], 16).shape[0] == 0
