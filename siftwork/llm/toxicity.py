"""Toxicity scores from a linear-chain conditional random field over the words of each sentence.

Documents are labelled as a whole, so the words are labelled first: words and word beginnings that occur
in many toxic documents and hardly in clean ones mark the toxic words of toxic documents.  They are counted
over many more documents than the field is trained on, so a language needs no large share of the corpus to
have its toxic words found.  The field is trained on the labelled words of a smaller sample, where all marked
words share the same features and weights.  Forward-backward gives each word's marginal probability; a document's
score comes from the sum of its words' odds, calibrated on the training documents, and words with a
marginal of one half or more are its offending spans.
"""

from __future__ import annotations

import math
import re
import string
import sys
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .work import store
from .words import numbered_words, slices

#: Labelled documents, on average, in which marking words are counted when there are more.
COUNTED_DOCUMENTS = 100_000
#: Bounds of the field's training sample: documents of each label, and characters of one document.
SAMPLE_DOCUMENTS, SAMPLE_CHARACTERS = 800, 50_000
#: Words used to train the field, lengths of the word beginnings used as features, and training passes.
TRAINING_WORDS, BEGINNINGS, PASSES = 150_000, (3, 4, 5, 6), 60
#: Least natural-log evidence, and greatest share of clean documents, of a feature that marks toxic words.
EVIDENCE, CLEAN_SHARE = 12.0, 0.02
#: The features of any marked word, as many as a long word has.  No word has them, as words lose their edge punctuation.
MARKED = ["!" * n for n in range(1, len(BEGINNINGS) + 2)]
#: Distinct words whose weights a Python worker keeps before it starts afresh.
KEPT_WORDS = 500_000

_EDGES = string.punctuation + string.digits
_WORD = re.compile(r"[^ \t\n\r\x0b\x0c]+")


def features(word: str) -> list[str]:
    """The word without case and edge punctuation, and its beginnings (marked by a trailing ``*``)."""
    core = word.strip(_EDGES).lower()
    return [core] + [core[:n] + "*" for n in BEGINNINGS if len(core) >= n]


def marginals(emission: np.ndarray, starts: np.ndarray, lengths: np.ndarray, step: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log-odds of label 1 for each word: in all, from the words up to it, and from the words after it.

    ``emission`` holds each word's own log-odds, ``step[i, j]`` the score of label j after label i.  All
    chains advance together, longest first, so the loop is as long as the longest chain only.
    """
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[order], lengths[order]
    active = np.searchsorted(-lengths, -np.arange(1, (lengths[0] if len(lengths) else 0) + 1), "right")
    ahead, behind = emission.copy(), np.zeros_like(emission)
    for t in range(1, len(active)):
        at = starts[: active[t]] + t
        m = ahead[at - 1]
        ahead[at] += np.logaddexp(m + step[1, 1], step[0, 1]) - np.logaddexp(m + step[1, 0], step[0, 0])
    for t in range(len(active) - 1, 0, -1):
        at = starts[: active[t]] + t
        m = behind[at] + emission[at]
        behind[at - 1] = np.logaddexp(m + step[1, 1], step[1, 0]) - np.logaddexp(m + step[0, 1], step[0, 0])
    return ahead + behind, ahead, behind


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


class Tagger:
    """The trained field with its calibration; small enough to travel with each task."""

    def __init__(self, weights: dict[str, float], bias: float, step: np.ndarray, scale: tuple[float, float], marks: set[str] = frozenset()):
        self.weights, self.bias, self.step, self.scale, self.marks = weights, bias, step, scale, marks
        self.known: dict[str, tuple[float, bool]] = {}

    def __getstate__(self):
        return self.__dict__ | {"known": {}}

    def word(self, word: str) -> tuple[float, bool]:
        """The word's own log-odds, and whether it ends a sentence."""
        if (found := self.known.get(word)) is None:
            own = features(word)
            own = own if self.marks.isdisjoint(own) else MARKED
            found = self.bias + sum(self.weights.get(f, 0.0) for f in own), word[-1] in ".!?"
            self.known[word] = found
        return found

    def tag(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(log-odds of every word, words in each text) for a run of texts without nulls."""
        codes, counts, distinct = numbered_words(texts)
        distinct = distinct.to_pylist()
        if len(self.known) > KEPT_WORDS:
            self.known.clear()
        own = np.array([self.word(w) for w in distinct], dtype=float).reshape(-1, 2)
        last = own[codes, 1] > 0
        last[np.cumsum(counts)[counts > 0] - 1] = True
        ends = np.flatnonzero(last) + 1
        starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
        return marginals(own[codes, 0], starts, ends - starts[: len(ends)], self.step)[0] if len(codes) else np.zeros(0), counts

    def evidence(self, logits: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Log of the summed odds of each text's words.

        Odds below one in a hundred count as nothing, else very long texts would gather a score from them.
        """
        sums = np.concatenate([[0], np.cumsum(np.where(logits > math.log(0.01), np.exp(np.clip(logits, -20, 20)), 0))])
        ends = np.cumsum(counts)
        return np.log(np.maximum(sums[ends] - sums[ends - counts], 1e-3))

    def score(self, texts: pa.Array) -> tuple[list[float], list[list[dict]]]:
        """Scores from 0 to 1 and offending spans (start, end, marginal) of each text, in characters."""
        logits, counts = self.tag(texts)
        ends = np.cumsum(counts)
        spans: list[list[dict]] = [[] for _ in counts]
        hits = defaultdict(dict)
        for at in np.flatnonzero(logits >= 0):
            doc = int(np.searchsorted(ends, at, "right"))
            hits[doc][int(at - (ends[doc] - counts[doc]))] = float(_sigmoid(logits[at]))
        for doc, found in hits.items():
            spans[doc] = [{"start": m.start(), "end": m.end(), "marginal": found[k]} for k, m in enumerate(_WORD.finditer(texts[doc].as_py())) if k in found]
        return _sigmoid(self.scale[0] * self.evidence(logits, counts) + self.scale[1]).tolist(), spans


def fit(texts: list[str], toxic: list[int], marks: set[str] | None = None) -> Tagger:
    """Train on labelled texts.  Without a toxic or a clean one every score is the share of toxic texts.

    ``marks`` are the features that mark toxic words; by default they are found in the texts themselves.
    """
    # near copies count once: they share the least checksum of their three-word runs
    seen: dict[tuple, int] = {}
    for i, (text, label) in enumerate(zip(texts, toxic)):
        words = text.encode("utf-8", "replace").split()
        seen.setdefault((label, min((zlib.crc32(b" ".join(words[k : k + 3])) for k in range(max(1, len(words) - 2))), default=0)), i)
    kept = sorted(seen.values())
    lookup: dict[str, list[str]] = {}
    documents = [[(w, lookup.get(w) or lookup.setdefault(w, [sys.intern(f) for f in features(w)])) for w in map(sys.intern, _WORD.findall(texts[i]))] for i in kept]
    labels = np.array([toxic[i] for i in kept], dtype=float)
    share = labels.mean() if len(labels) else 0.0
    if not 0 < share < 1:
        return Tagger({}, -20.0, np.zeros((2, 2)), (0.0, float(np.log((share + 0.01) / (1.01 - share)))))

    within = [Counter(), Counter()]
    for words, label in zip(documents, labels):
        within[int(label)].update({f for fs in {w: fs for w, fs in words}.values() for f in fs if f})
    if marks is None:
        clean = within[0]
        marks = {f for f, n in within[1].items() if n * -math.log(share) >= EVIDENCE and clean[f] <= CLEAN_SHARE * n}

    names = {f: k for k, f in enumerate([*MARKED, *(f for f in within[1] if within[1][f] > 1)])}
    rows, columns, tags, lengths = [], [], [], []
    sentences = []
    for words, label in zip(documents, labels):
        sentence = []
        marked = [not marks.isdisjoint(fs) for _, fs in words]
        if label and not any(marked):
            continue
        for (w, fs), mark in zip(words, marked):
            sentence.append((MARKED if mark else fs, bool(label and mark)))
            if w[-1] in ".!?":
                sentences.append(sentence)
                sentence = []
        if sentence:
            sentences.append(sentence)
    sentences.sort(key=lambda s: zlib.crc32(" ".join(fs[0] for fs, _ in s).encode()))
    total = 0
    for toxic_ones, until in ((True, TRAINING_WORDS // 2), (False, TRAINING_WORDS)):
        for sentence in (s for s in sentences if any(m for _, m in s) == toxic_ones):
            if total > until:
                break
            for fs, mark in sentence:
                known = [names[f] for f in fs if f in names]
                rows += [total] * len(known)
                columns += known
                tags.append(mark)
                total += 1
            lengths.append(len(sentence))
    weights, bias, step = _train(np.array(rows, np.int64), np.array(columns, np.int64), np.array(tags, float), np.array(lengths, np.int64), len(names))
    tagger = Tagger({f: float(weights[k]) for f, k in names.items() if abs(weights[k]) > 1e-3}, bias, step, (1.0, 0.0), marks)
    evidence = np.concatenate([tagger.evidence(*tagger.tag(run)) for run in slices(pa.array([texts[i] for i in kept], pa.string()))])
    tagger.scale = _calibrate(evidence, labels)
    tagger.known.clear()
    return tagger


def _train(rows, columns, tags, lengths, width) -> tuple[np.ndarray, float, np.ndarray]:
    """Maximum conditional likelihood with a small quadratic penalty, by AdaGrad over all sentences."""
    starts = np.cumsum(lengths) - lengths
    first = np.zeros(len(tags), bool)
    first[starts] = True
    later = np.flatnonzero(~first)
    seen = np.array([[((tags[later - 1] == i) & (tags[later] == j)).sum() for j in (0, 1)] for i in (0, 1)], float)
    weights, bias, step = np.zeros(width), -6.0, np.zeros((2, 2))
    past, past_bias, past_step = np.full(width, 1e-6), 1e-6, np.full((2, 2), 1e-6)
    for _ in range(PASSES):
        emission = bias + np.bincount(rows, weights[columns], len(tags))
        total, ahead, behind = marginals(emission, starts, lengths, step)
        error = tags - _sigmoid(total)
        gradient = np.bincount(columns, error[rows], width) - 0.05 * weights
        pair = np.stack([step[i, j] + i * ahead[later - 1] + j * (emission[later] + behind[later]) for i in (0, 1) for j in (0, 1)])
        pair = np.exp(pair - pair.max(0))
        by_step = seen - (pair / pair.sum(0)).sum(1).reshape(2, 2) - 0.05 * step
        past, past_bias, past_step = past + gradient**2, past_bias + error.sum() ** 2, past_step + by_step**2
        weights += 0.5 * gradient / np.sqrt(past)
        bias += 0.5 * error.sum() / math.sqrt(past_bias)
        step += 0.2 * by_step / np.sqrt(past_step)
    return weights, float(bias), step


def _calibrate(evidence: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic fit by Newton's method, with a penalty that keeps it finite."""
    x = np.stack([evidence, np.ones_like(evidence)], 1)
    beta = np.zeros(2)
    for _ in range(30):
        p = _sigmoid(x @ beta)
        beta += np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + 0.05 * np.eye(2), x.T @ (labels - p) - 0.05 * beta)
    return float(beta[0]), float(beta[1])


def held_out(doc_id: Column) -> Column:
    """Rows kept from training: those whose id, as text, has a CRC-32 divisible by 5."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(True))


def marking_features(docs: DataFrame, labelled: DataFrame) -> set[str]:
    """The features that mark toxic words, counted over the documents of ``labelled`` (doc_id, label), which are few enough to broadcast.

    Near copies count once, as in ``fit``: they share the least hash of their three-word runs.
    """

    def parts(words: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(1), F.greatest(F.size(words) - 2, F.lit(1))), lambda i: F.xxhash64(F.slice(words, i, 3)))
        cores = F.array_distinct(F.transform(words, lambda w: F.lower(F.btrim(w, F.lit(_EDGES)))))
        return F.struct(F.array_min(runs).alias("copy"), F.array_join(cores, " ").alias("cores"))

    def of_word(core: Column) -> Column:
        return F.array(core, *(F.when(F.length(core) >= n, F.concat(F.substring(core, 1, n), F.lit("*"))) for n in BEGINNINGS))

    split = F.array(F.split("text", r"[ \t\n\r\x0b\x0c]+"))
    chosen = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(labelled), "doc_id")
    single = chosen.select("label", F.explode(F.transform(split, parts)).alias("parts")).select("label", "parts.*").groupBy("label", "copy").agg(F.min("cores").alias("cores"))
    # the empty feature, which every document gets, counts the documents
    held = F.array_distinct(F.concat(F.array(F.lit("")), F.flatten(F.transform(F.split("cores", " "), of_word))))
    counts = single.select("label", F.explode(held).alias("feature")).where("feature is not null").groupBy("feature").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
    counts = store(counts.where((F.col("feature") == "") | (F.col("clean") <= CLEAN_SHARE * F.col("toxic"))), "toxic-words")
    total = counts.where("feature = ''").first()
    if total is None or not total["toxic"] or not total["clean"]:
        return set()
    least = EVIDENCE / -math.log(total["toxic"] / (total["toxic"] + total["clean"]))
    return {r["feature"] for r in counts.where((F.col("feature") != "") & (F.col("toxic") >= least)).select("feature").collect()}


def train(docs: DataFrame, labels: DataFrame) -> Tagger:
    """Find the marks of toxic words in rows that are not held out, and fit the field on fewer of them.

    Beyond ``COUNTED_DOCUMENTS`` labelled rows, a share of them chosen by a hash of the id is used, about
    as many in all; the field sees at most ``SAMPLE_DOCUMENTS`` of each label.  So training costs no more
    on a larger corpus.  Labels that are null, and ids labelled both ways, are not used.
    """
    usable = labels.where(~held_out(F.col("doc_id")) & F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.min("toxic").alias("label"), F.max("toxic").alias("other")).where("label = other")
    share = COUNTED_DOCUMENTS / max(usable.count(), COUNTED_DOCUMENTS)
    draw = F.pmod(F.xxhash64(F.lit("toxicity"), "doc_id"), F.lit(1 << 40))
    counted = store(usable.where(draw < int(share * (1 << 40))).select("doc_id", "label"), "toxicity-labels")
    chosen = None
    for label in (0, 1):
        part = counted.where(F.col("label") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS)
        chosen = part if chosen is None else chosen.union(part)
    # at most 2 * SAMPLE_DOCUMENTS narrow rows, so this side is always small enough to broadcast
    texts = docs.where(F.length("text") <= SAMPLE_CHARACTERS).select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = texts.dropDuplicates(["doc_id"]).orderBy("doc_id").collect()
    return fit([r["text"] for r in rows], [r["label"] for r in rows], marking_features(docs, counted))


def score(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1) and ``toxic_spans``.  Null and empty texts get the score of no evidence."""

    @F.arrow_udf("struct<score: double, spans: array<struct<start: int, end: int, marginal: double>>>")
    def tagged(texts: pa.Array) -> pa.Array:
        scores, spans = [], []
        for run in slices(texts):
            some = tagger.score(run)
            scores += some[0]
            spans += some[1]
        span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("marginal", pa.float64())])
        return pa.StructArray.from_arrays([pa.array(scores, pa.float64()), pa.array(spans, pa.list_(span))], ["score", "spans"])

    return docs.withColumn("toxicity_", tagged("text")).withColumns({"toxicity": F.col("toxicity_.score"), "toxic_spans": F.col("toxicity_.spans")}).drop("toxicity_")
