"""Packing tokenised documents into sequences of one length, as a cutting-stock problem.

A document longer than a sequence is cut into whole sequences and a rest.  The rests are packed from
their length histogram alone: a linear program chooses how often to use each pattern of lengths, a
knapsack dynamic program prices new patterns for it, and the rounded patterns are laid over the ranked
rests.  The program sees only the histogram, so it costs the same for any number of documents.
"""

from __future__ import annotations

import functools
import os
import string
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .words import numbered_words, slices
from .work import store

#: Lengths are rounded up to a multiple of this for the histogram; the rounding is the only planned padding.
UNIT = 4
#: The program stops once its sequences are within this share of the least possible number.
GAP = 0.001
#: Patterns that are priced at most.
STEPS = 2_000
#: Distinct words whose ids a Python worker keeps before it starts afresh.
KEPT_WORDS = 400_000
#: Punctuation after a word that a tokenizer of words never joins with it.
CLOSING = ".,;:!?"


class WordTokenizer:
    """Token ids of texts by a tokenizer that never joins words across white space, encoding each distinct word once."""

    def __init__(self, path: str, literal_specials: bool = False):
        self.path, self.literal_specials = path, literal_specials
        self.tokenizer = Tokenizer.from_file(self.path)
        self.tokenizer.encode_special_tokens = self.literal_specials
        self.break_id = self.tokenizer.token_to_id("<|endoftext|>")
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self._forget()

    def _forget(self) -> None:
        """Start afresh: words, where the ids of each start in ``pool`` and how many they are."""
        self.words, self.pool = pa.array([], pa.string()), np.zeros(0, np.uint32)
        self.first, self.sizes = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def __reduce__(self):
        return _loaded, (self.path, self.literal_specials)

    def encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all words in turn, ids in each word).

        Words of plain letters are encoded without case and closing punctuation, so that their forms share one entry.
        """
        core = pc.utf8_rtrim(words, CLOSING)
        plain = pc.ascii_is_alpha(core)
        closed = pc.and_(plain, pc.not_equal(pc.binary_length(core), pc.binary_length(words)))
        tails = pc.ascii_ltrim(words.filter(closed), string.ascii_letters)
        forms = pa.concat_arrays([pc.if_else(plain, pc.ascii_lower(core), words), tails]).dictionary_encode()
        entries = self._entries(forms.dictionary)[forms.indices.to_numpy(zero_copy_only=False)]
        # a word and its closing punctuation are two parts, the second mostly empty
        first, sizes = np.zeros((2, len(words), 2), np.int64)
        closed = closed.to_numpy(zero_copy_only=False)
        for part, rows, of in ((0, slice(None), entries[: len(words)]), (1, closed, entries[len(words) :])):
            first[rows, part], sizes[rows, part] = self.first[of], self.sizes[of]
        return _stretches(self.pool, first.ravel(), sizes.ravel()), sizes.sum(1)

    def _entries(self, words: pa.Array) -> np.ndarray:
        """The entry of each of some distinct words; those not met before are encoded."""
        if len(self.words) + len(words) > KEPT_WORDS:
            self._forget()
        known = pc.index_in(words, value_set=self.words)
        entries = pc.fill_null(known, -1).to_numpy(zero_copy_only=False).astype(np.int64)
        missing = np.flatnonzero(entries < 0)
        new = words.take(pa.array(missing))
        special = pc.match_substring(new, "<|").to_numpy(zero_copy_only=False)
        letters = pc.ascii_is_alpha(new).to_numpy(zero_copy_only=False)
        for chosen, encode in ((letters, self._encode_letters), (~letters & ~special, self._encode_others), (special, self._encode_singly)):
            if chosen.any():
                some = new.filter(pa.array(chosen))
                ids, starts, ends = encode(some.to_pylist())
                if len(ends) != len(some):
                    raise ValueError("the tokenizer joins words across white space")
                entries[missing[chosen]] = len(self.words) + np.arange(len(some))
                self.words = pa.concat_arrays([self.words, some])
                self.first, self.sizes = np.append(self.first, len(self.pool) + starts), np.append(self.sizes, ends - starts)
                self.pool = np.append(self.pool, ids)
        return entries

    # Each of these returns ids and where those of each word start and end.
    def _encode_letters(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ids = self._encode_at_once(" ".join(words))
        ends = np.flatnonzero(self.ends[ids]) + 1
        return ids, np.append(0, ends[:-1]), ends

    def _encode_others(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """These words may give several word ends, so they are told apart by an id that ordinary words can't give."""
        ids = self._encode_at_once(" <|endoftext|> ".join(words))
        ends = np.append(np.flatnonzero(ids == self.break_id), len(ids))
        return ids, np.append(0, ends[:-1] + 1), ends

    def _encode_singly(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        found = [np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, np.uint32) for word in words]
        ends = np.cumsum([len(ids) for ids in found])
        return np.concatenate(found), np.append(0, ends[:-1]), ends

    def _encode_at_once(self, text: str) -> np.ndarray:
        self.tokenizer.encode_special_tokens = False
        ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)
        self.tokenizer.encode_special_tokens = self.literal_specials
        return ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts in turn, ids in each text)."""
        codes, counts, distinct = numbered_words(texts)
        pool, sizes = self.encode_words(distinct)
        per_word = sizes[codes]
        total = np.append(0, np.cumsum(per_word))
        word_ends = np.cumsum(counts)
        return _stretches(pool, (np.cumsum(sizes) - sizes)[codes], per_word), total[word_ends] - total[word_ends - counts]


def _loaded(path: str, literal_specials: bool) -> WordTokenizer:
    """The tokenizer of this process, which later tasks find loaded and with the words it has met."""
    return _loaded_version(path, literal_specials, os.stat(path).st_mtime_ns)


@functools.lru_cache(maxsize=2)
def _loaded_version(path: str, literal_specials: bool, changed: int) -> WordTokenizer:
    return WordTokenizer(path, literal_specials)


def _stretches(values: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Stretches of ``values`` one after the other, given where each starts and how long it is."""
    ends = np.cumsum(sizes)
    return values[np.repeat(first - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)]


def token_pieces(docs: DataFrame, tokenizer_path: str, sequence_tokens: int = 2048, end_id: int = 1) -> DataFrame:
    """The documents as pieces of at most ``sequence_tokens`` ids: doc_id, start, length, doc_tokens and ids (binary).

    ``ids`` holds little-endian unsigned 32-bit ids.  Every document ends with ``end_id``, so a null or
    empty text gives one piece of one id.
    """
    tokenizer = WordTokenizer(tokenizer_path)
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()), ("ids", pa.binary())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for run in slices(batch["text"], 2_000_000):
                ids, counts = tokenizer.encode(run)
                ends = np.cumsum(counts)
                # every document's ids followed by the end id, in one array whose pieces are cut by their offsets
                whole = np.insert(ids, ends, np.uint32(end_id)).astype("<u4")
                counts = counts + 1
                pieces = -(-counts // sequence_tokens)
                doc = np.repeat(np.arange(len(run)), pieces)
                start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * sequence_tokens
                length = np.minimum(sequence_tokens, counts[doc] - start)
                offsets = np.concatenate([[0], 4 * np.cumsum(length)]).astype(np.int32)
                columns = [
                    batch["doc_id"][at : at + len(run)].take(pa.array(doc)), pa.array(start), pa.array(length), pa.array(counts[doc]),
                    pa.Array.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(offsets), pa.py_buffer(whole)])]
                at += len(run)
                yield pa.RecordBatch.from_arrays(columns, schema=schema)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, "doc_id long, start long, length long, doc_tokens long, ids binary")


def price(values: np.ndarray, lengths: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable pattern that fits: its value and how often it holds each length (unbounded knapsack)."""
    worth = np.full(capacity + 1, -np.inf)
    worth[lengths] = values
    best, taken = np.zeros(capacity + 1), np.zeros(capacity + 1, int)
    for c in range(1, capacity + 1):
        gains = worth[1 : c + 1] + best[c - 1 :: -1]
        top = int(gains.argmax())
        best[c], taken[c] = (gains[top], top + 1) if gains[top] > best[c - 1] else (best[c - 1], 0)
    pattern, c = np.zeros(capacity + 1, int), capacity
    while c > 0:
        pattern[taken[c]] += 1
        c -= taken[c] or 1
    return float(best[capacity]), pattern[lengths]


def first_patterns(lengths: np.ndarray, demand: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """One pattern for each length, filled from the longest down, and how often each is used.

    A pattern is used until one of its lengths runs out, which later patterns then lack.  So the patterns
    are independent, and they already hold exactly ``demand``.
    """
    left, columns, used = demand.copy(), np.zeros((len(lengths), len(lengths))), np.zeros(len(lengths))
    open_ = np.ones(len(lengths), bool)
    for t in range(len(lengths)):
        room = capacity
        for i in np.flatnonzero(open_)[::-1]:
            columns[i, t] = k = min(room // lengths[i], max(1, int(left[i])))
            room -= int(k) * lengths[i]
            if room < lengths[0]:
                break
        inside = np.flatnonzero(columns[:, t])
        times = left[inside] / columns[inside, t]
        out = inside[times.argmin()]
        used[t] = times.min()
        left = np.maximum(left - used[t] * columns[:, t], 0)
        open_[out] = False
    return columns, used


def cut_patterns(histogram: dict[int, int], capacity: int) -> list[tuple[Counter, int]]:
    """(pattern, times used) that hold exactly ``histogram`` {length: count} in few bins of ``capacity``.

    Column generation with a revised simplex on the fractional program; the whole parts of its solution
    are used as they are, and the few items left over are packed first-fit by decreasing length.
    """
    if not histogram:
        return []
    lengths = np.array(sorted(histogram))
    demand = np.array([histogram[n] for n in lengths], float)
    columns, used = first_patterns(lengths, demand, capacity)
    inverse = np.linalg.inv(columns)
    # Prices that let no pattern be worth more than 1 bound the number of bins from below.  New patterns are
    # priced between the best such prices and the current ones, which swing widely on their own.
    anchor = lengths / capacity
    bound, pull = anchor @ demand, 0.9
    # Every step holds exactly the demand, so stopping after STEPS of them costs bins at most, never items.
    for _ in range(STEPS):
        if used.sum() <= bound * (1 + GAP):
            break
        dual = inverse.sum(0)
        mixed = pull * anchor + (1 - pull) * dual
        value, pattern = price(mixed, lengths, capacity)
        if mixed @ demand / value > bound:
            anchor, bound = mixed / value, mixed @ demand / value
        if dual @ pattern <= 1 + 1e-9:  # no gain at the current prices
            if pull == 0:
                break
            pull = pull - 0.3 if pull > 0.3 else 0.0
            continue
        pull = 0.9
        change = inverse @ pattern
        ratio = np.where(change > 1e-9, used / np.maximum(change, 1e-9), np.inf)
        out = int(ratio.argmin())
        row = inverse[out] / change[out]
        used = np.maximum(used - ratio[out] * change, 0)
        used[out] = ratio[out]
        inverse -= np.outer(change, row)
        inverse[out] = row
        columns[:, out] = pattern
    times = np.floor(used + 1e-9).astype(int)
    while ((over := columns @ times - demand) > 0.5).any():  # rounding noise
        times[np.flatnonzero((columns[int(over.argmax())] > 0) & (times > 0))[0]] -= 1
    plan = [(Counter({int(n): int(k) for n, k in zip(lengths, columns[:, j]) if k}), int(t)) for j, t in enumerate(times) if t]
    left = {int(n): int(round(d)) for n, d in zip(lengths, demand - columns @ times) if round(d)}
    while left:
        room, pattern = capacity, Counter()
        for n in sorted(left, reverse=True):
            if k := min(left[n], room // n):
                pattern[n] += k
                room -= k * n
        repeats = min(left[n] // k for n, k in pattern.items())
        plan.append((pattern, repeats))
        left = {n: k for n in left if (k := left[n] - repeats * pattern[n])}
    return plan


def pack(pieces: DataFrame, sequence_tokens: int = 2048) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; ``length`` says how many tokens a piece has.

    Pieces of a whole sequence stand alone.  The pieces of a sequence follow one another without a gap.
    All other columns of ``pieces`` are kept; an empty table gives an empty one.
    """
    pieces = store(pieces.withColumn("piece_", F.monotonically_increasing_id()), "pieces")
    # pieces are ranked within the part that wrote them, so one frequent length is not ranked in one task
    rests = pieces.where(F.col("length") < sequence_tokens).select("piece_", "length", F.ceil(F.col("length") / UNIT).cast("int").alias("units"), F.shiftright("piece_", 33).alias("part"))
    by_part = rests.groupBy("units", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("units").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = by_part.select("units", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    ranked = rests.join(firsts, ["units", "part"]).withColumn("rank", F.col("first") + F.row_number().over(Window.partitionBy("units", "part").orderBy("piece_")) - 1)

    histogram = {r["units"]: r["n"] for r in by_part.groupBy("units").agg(F.sum("n").alias("n")).collect()}  # at most sequence_tokens / UNIT rows
    uses, sequence, at = [], 0, Counter()
    for pattern, times in cut_patterns(histogram, sequence_tokens // UNIT):
        for units, k in pattern.items():
            uses.append((units, at[units], at[units] + k * times, k, sequence))
            at[units] += k * times
        sequence += times
    layout = pieces.sparkSession.createDataFrame(uses, "u int, low long, high long, each int, base long")
    # the layout has a row for each length of each pattern, whatever the number of pieces
    placed = ranked.join(F.broadcast(layout), (F.col("units") == F.col("u")) & (F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("high"))).select(
        "piece_", (F.col("base") + F.floor((F.col("rank") - F.col("low")) / F.col("each"))).alias("sequence_id"), "length")
    inside = Window.partitionBy("sequence_id").orderBy("piece_").rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.select("piece_", "sequence_id", F.coalesce(F.sum("length").over(inside), F.lit(0)).alias("offset"))
    alone = F.col("piece_") + F.lit(sequence)
    return pieces.join(placed, "piece_", "left").withColumns({"sequence_id": F.coalesce("sequence_id", alone), "offset": F.coalesce("offset", F.lit(0))}).drop("piece_")
