"""The filter audit against applying the filters one after the other, over small made-up rows."""

from __future__ import annotations

import random
import re
from itertools import permutations

import numpy as np

from siftwork.llm import filter_audit

rng = random.Random(4)
DOCS = "doc_id long, text string, source string, part string, good string"


def text() -> str:
    words = [rng.choice(["the", "Of", "naïve", "word%d" % rng.randint(0, 300)]) for _ in range(rng.choice([3, 150, 199, 200, 210, 400]))]
    return rng.choice(["", "", "#", "A|B "]) + rng.choice([" ", "\n", "\x0b"]).join(words)


def failures(rows):
    """The letters of the filters that each row fails, straight from their definitions."""
    out = []
    for doc_id, body, *_ in rows:
        body = body or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", body)
        out.append({
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", body)) > 2 * len(body),
            "D": bool(re.search(r"[#$%&*|]", body)), "E": doc_id is not None and any(o[0] is not None and o[0] < doc_id and (o[1] or "") == body for o in rows)})
    return out


def expected(rows, labels):
    failed = failures(rows)
    good = {d for d, q, _ in labels if q == 1} - {None}
    toxic = {d for d, _, t in labels if t == 1} - {None}
    result = {}
    for part in {r[2] or "" for r in rows}:
        own = [(r[0], f) for r, f in zip(rows, failed) if (r[2] or "") == part]
        removed_at = {}
        for order in permutations("ABCDE"):
            left = own
            for step, letter in enumerate(order, 1):
                gone = [x for x in left if x[1][letter]]
                left = [x for x in left if not x[1][letter]]
                removed_at[letter] = removed_at.get(letter, 0) + len(gone)
                result[part, "".join(order), step] = [
                    len(left), len(gone), sum(f[letter] for _, f in own) - len(gone), sum(f[letter] and sum(f.values()) == 1 for _, f in own),
                    sum(d in good for d, _ in gone), sum(d in toxic for d, _ in gone)]
        for (p, order, step), row in result.items():
            if p == part:
                row.append(removed_at[order[step - 1]])
    return result


def test_every_order_matches_filtering_in_turn(spark):
    rows = [(i, text(), rng.choice(["a", "b", None, ""]), "x", "x") for i in range(150)]
    rows += [(300 + i, rows[i % 7][1], "a", None, "x") for i in range(20)] + [(400, None, "b", "x", "x"), (401, "", "only", "x", "x"), (None, rows[0][1], "b", "x", "x"), rows[2]]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 170, 2)] + [(2, 1, 1), (None, 1, 1), (999, 1, 1)]
    found = filter_audit.audit_filters(spark.createDataFrame(rows, DOCS).repartition(4), spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    got = {(r["part"], r["filter_order"], r["step"]): list(r)[3:] for r in found.collect()}
    assert got == expected(rows, labels)


def test_empty_tables(spark):
    assert filter_audit.audit_filters(spark.createDataFrame([], DOCS), spark.createDataFrame([], "doc_id long, quality int, toxic int")).collect() == []


def test_positional_counts():
    for n in (0, 1, 2, 3, 1000):
        words = np.random.default_rng(n).integers(0, 2**32, n, dtype=np.uint32)
        assert filter_audit.positional_counts(words).tolist() == [int(((words >> i) & 1).sum()) for i in range(32)]


def test_words_of_very_long_texts(monkeypatch):
    body = text().encode() * 5 + b"x" * 500
    whole = filter_audit.word_counts(body)
    monkeypatch.setattr(filter_audit, "BLOCK", 40)
    assert filter_audit.word_counts(body) == whole
