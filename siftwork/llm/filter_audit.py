"""How the filters of a corpus interact: what each removes alone, after the others, and in every order.

Every document becomes one survival word: 32 bits, one for each subset of the five filters, set where the
document survives all filters of that subset.  Adding the words bit by bit counts the survivors of all
subsets at once, for each part of the corpus and each label, in a single pass.  Everything else, such as
the effect of an order of filters, follows from those 32 numbers.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .work import store

#: The filters by letter; filter i fails by bit i.
SHORT, REPETITIVE, CAPITALS, SYMBOLS, COPY = range(5)
FILTERS = "ABCDE"
SUBSETS = 1 << len(FILTERS)
#: The survival word of every combination of failed filters.
SURVIVES = np.array([sum(1 << s for s in range(SUBSETS) if not s & failed) for failed in range(SUBSETS)], np.uint32)
#: The counted groups: all documents, those of good quality, toxic ones.
LABELS = ("all", "good", "toxic")
#: Bytes of a text whose words are counted at once.
BLOCK = 4_000_000

_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_CAPITALS, _MARKS, _CONTINUED = bytes(range(65, 91)), b"#$%&*|", bytes(range(0x80, 0xC0))


def word_counts(text: bytes) -> tuple[int, int]:
    """Words and distinct words of a text."""
    if len(text) <= BLOCK:
        words = text.split()
        return len(words), len(set(words))
    total, distinct, at = 0, set(), 0
    while at < len(text):
        gap = _SPACE.search(text, at + BLOCK)
        stop = gap.end() if gap else len(text)
        words = text[at:stop].split()
        total += len(words)
        distinct.update(words)
        at = stop
    return total, len(distinct)


def failed_filters(text: bytes, min_words: int = 200, distinct_percent: int = 50, capitals_percent: int = 2) -> int:
    """Bits of the filters that the text fails by itself: too short, too repetitive, too many capitals, symbols."""
    words, distinct = word_counts(text)
    count = lambda drop: len(text) - len(text.translate(None, drop))
    return (
        (words < min_words) << SHORT
        | (100 * distinct < distinct_percent * words) << REPETITIVE
        | (100 * count(_CAPITALS) > capitals_percent * (len(text) - count(_CONTINUED))) << CAPITALS
        | (count(_MARKS) > 0) << SYMBOLS
    )


def positional_counts(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit words have each bit set.

    Carry-save adders turn three words of one weight into a sum of that weight and a carry of twice the
    weight, for all 32 places at once, until at most two words of each weight are left.
    """
    counts, weight = np.zeros(32, np.int64), 1
    while len(words):
        carries = []
        while len(words) > 2:
            n = len(words) // 3
            a, b, c, rest = words[:n], words[n : 2 * n], words[2 * n : 3 * n], words[3 * n :]
            odd = a ^ b
            carries.append((a & b) | (c & odd))
            words = np.concatenate([odd ^ c, rest])
        counts += weight * ((words[:, None] >> np.arange(32, dtype=np.uint32)) & 1).sum(0, dtype=np.int64)
        words = np.concatenate(carries) if carries else words[:0]
        weight *= 2
    return counts


def subset_survivors(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, survivors): documents of each ``source`` that survive each subset of filters, in all and by label.

    ``survivors`` holds 32 counts for each of ``LABELS``; bit i of a position stands for filter i.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, failed = [], []
            for value in batch["text"]:
                text = value.as_buffer().to_pybytes() if value.is_valid else b""
                digests.append(hashlib.sha256(text).digest())
                failed.append(failed_filters(text))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["part"], pa.array(digests, pa.binary()), pa.array(failed, pa.int32())], ["doc_id", "part", "digest", "failed"])

    part = F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part")
    judged = store(docs.select(F.col("doc_id").cast("long"), part, "text").mapInArrow(judge, "doc_id long, part string, digest binary, failed int"), "filters")
    # copies: only texts that occur again are looked up
    first = judged.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").select("digest", "first_id")
    marked = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    copy = F.coalesce(F.col("first_id") < F.col("doc_id"), F.lit(False)).cast("int")
    flagged = judged.join(first, "digest", "left").join(marked, "doc_id", "left").select(
        "part", F.col("failed").bitwiseOR(copy * (1 << COPY)).alias("failed"), F.coalesce("good", F.lit(0)).alias("good"), F.coalesce("toxic", F.lit(0)).alias("toxic"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["word"] = SURVIVES[batch["failed"].to_numpy()]
            rows = [(name, np.concatenate([positional_counts(own["word"].to_numpy()[chosen]) for chosen in (slice(None), own["good"] == 1, own["toxic"] == 1)]))
                    for name, own in batch.groupby("part")]
            yield pd.DataFrame(rows, columns=["part", "counts"])

    counted = flagged.mapInPandas(count, "part string, counts array<long>").groupBy("part")
    return counted.agg(F.array(*[F.sum(F.col("counts")[i]) for i in range(SUBSETS * len(LABELS))]).alias("survivors"))


def order_effects(survivors: np.ndarray) -> list[tuple]:
    """What every step of every order of the filters does, from the survivors of each subset (labels by subsets).

    Rows (filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost, shapley).
    """
    everyone, everything = survivors[0], SUBSETS - 1
    size = len(FILTERS)
    shapley = [
        sum(factorial(s.bit_count()) * factorial(size - 1 - s.bit_count()) * int(everyone[s] - everyone[s | 1 << f]) for s in range(SUBSETS) if not s >> f & 1)
        for f in range(size)
    ]
    rows = []
    for order in permutations(range(size)):
        before = 0
        for step, f in enumerate(order, 1):
            after = before | 1 << f
            lost = survivors[:, before] - survivors[:, after]
            rows.append((
                "".join(FILTERS[i] for i in order), step, int(everyone[after]), int(lost[0]), int(everyone[0] - everyone[1 << f] - lost[0]),
                int(everyone[everything ^ 1 << f] - everyone[everything]), int(lost[1]), int(lost[2]), shapley[f]))
            before = after
    return rows


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The effect of each step of all 120 orders of the filters, for each source of ``docs`` (doc_id, text, source).

    Null texts count as empty and null sources as the part with an empty name.  A text counts as a copy if a
    smaller id has the same text; documents without an id are no copies and have none.  Of several labels of
    a document (doc_id, quality, toxic) any 1 counts; labels without an id are nobody's.  An empty table gives an empty one.
    """
    columns = ["filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]

    def unfold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, counts in zip(batch["part"], batch["survivors"]):
                effects = pd.DataFrame(order_effects(np.asarray(counts).reshape(len(LABELS), SUBSETS)), columns=columns)
                effects.insert(0, "part", part)
                yield effects

    counts = ", ".join(f"{c} long" for c in columns[2:])
    return subset_survivors(docs, labels).mapInPandas(unfold, f"part string, filter_order string, step int, {counts}")
