"""Text jobs: small hand-made inputs with known answers, laws, and the reference SQL."""

from __future__ import annotations

import collections
import re

import pytest
from pyspark.sql import functions as F

from siftwork.functions.text import DEFAULT_STOP_WORDS, normalize_word
from siftwork.operators import text as ops
from siftwork.plans import text as jobs

from conftest import assert_same_bag, rows_of

LINES = ["The cat's hat, the cat", "the, cat not 42"]


@pytest.fixture()
def lines(spark):
    return spark.createDataFrame([(t,) for t in LINES] + [(None,), ("",), (" \t ",)], "text string")


def test_word_count_doubles_raw_tokens(lines):
    got = dict(rows_of(ops.word_count(ops.token_bag(lines))))
    assert got == {"cat": 4, "42": 2, "The": 2, "cat's": 2, "hat,": 2, "not": 2, "the": 2, "the,": 2}


def test_word_frequencies_normalise(lines):
    got = dict(rows_of(ops.word_frequencies(ops.token_bag(lines))))
    assert got == {"cat": 3, "the": 3, "hat": 1, "not": 1}


def test_top_words_threshold_is_strict(spark):
    twice = spark.createDataFrame([(t,) for t in LINES * 2], "text string")
    assert rows_of(ops.top_words(ops.token_bag(twice))) == [("cat", 6), ("the", 6)]
    five = spark.createDataFrame([(t,) for t in LINES * 5], "text string")
    assert [w for w, _ in rows_of(ops.top_words(ops.token_bag(five)))] == ["cat", "the"]
    once = spark.createDataFrame([(t,) for t in LINES], "text string")
    assert rows_of(ops.top_words(ops.token_bag(once))) == []


def test_remove_stopwords_keeps_duplicates(lines):
    got = sorted(r[0] for r in rows_of(ops.remove_stopwords(ops.token_bag(lines))))
    assert got == ["42", "cat", "cat", "cat's", "hat,", "not", "the,"]
    distinct = sorted(r[0] for r in rows_of(ops.remove_stopwords(ops.token_bag(lines), distinct=True)))
    assert distinct.count("cat") == 1


def test_pattern_and_letter_ranges(lines):
    assert rows_of(ops.pattern_word_count(ops.token_bag(lines))) == [("hat,", 2)]
    assert dict(rows_of(ops.letter_range_counts(ops.token_bag(lines)))) == {"A_M": 5, "N_Z": 4}


@pytest.mark.parametrize(
    "token, word",
    [("Cat's", "cat"), ("CAT'S", "cats"), ("(Cat's", "(cat"), ("1990's", "1990"), ("O'Neil's", "o"),
     ("'she", "'she"), ("don't", "dont"), ("cat’s", "cats"), ("well-known", "wellknown"),
     ("café", "caf"), ("1990", ""), ("'s", "'s"), ("İstanbul's", "i̇stanbul"),
     ("ΟΔΟΣ's", "οδος")],
)
def test_normalize_word(spark, token, word):
    got = spark.range(1).select(normalize_word(F.lit(token))).first()[0]
    assert got == word


def test_separators(spark):
    df = spark.createDataFrame([("a\u000bb c d\re\ff\tg\nh  i",)], "text string")
    got = [r[0] for r in rows_of(ops.token_bag(df))]
    assert got == ["a\u000bb", "c d", "e", "f", "g", "h", "i"]


def _python_tokens(folder_rows):
    return [t for text in folder_rows if text for t in re.findall(r"[^ \t\n\r\f]+", text)]


def test_weighted_count_matches_brute_force(spark, small_dir):
    texts = [r[0] for r in rows_of(jobs.corpus(spark, small_dir).select("text"))]
    expected = collections.Counter(_python_tokens(texts))
    got = dict(rows_of(jobs.weighted_word_count(spark, small_dir)))
    assert got == {w: 2 * c for w, c in expected.items()}


def test_line_tokens_law(spark, small_dir):
    toks = rows_of(jobs.line_tokens(spark, small_dir))
    by_line = collections.defaultdict(list)
    for line_id, pos, tok in toks:
        by_line[line_id].append((pos, tok))
    texts = dict(rows_of(jobs.corpus(spark, small_dir).select("line_id", "text")))
    for line_id, text in texts.items():
        joined = "".join(t for _, t in sorted(by_line.get(line_id, [])))
        assert joined == re.sub(r"[ \t\n\r\f]", "", text or "")


def test_stop_words_never_survive(spark, small_dir):
    words = {r[0] for r in rows_of(jobs.stopword_vocabulary(spark, small_dir))}
    assert not words & set(DEFAULT_STOP_WORDS)
    custom = jobs.custom_stopword_tokens(spark, small_dir)
    stops = {(w or "").strip().lower() for (w,) in rows_of(jobs.read_table(spark, small_dir, "stop_words").select("word"))}
    assert not {r[0] for r in rows_of(custom)} & stops


def test_approx_top_words_error_bound(spark, small_dir):
    exact = dict(rows_of(jobs.word_frequencies(spark, small_dir)))
    n = sum(exact.values())
    c100 = sorted(exact.values(), reverse=True)[min(99, len(exact) - 1)]
    got = dict(rows_of(jobs.approx_top_words(spark, small_dir)))
    assert len(got) <= 100
    for w, c in got.items():
        assert abs(c - exact[w]) <= 0.001 * n
        assert exact[w] >= c100 - 0.002 * n
    for w, c in exact.items():
        if c > c100 + 0.002 * n:
            assert w in got


def test_approx_vocabulary_within_five_percent(spark, small_dir):
    words = rows_of(jobs.normalized_words(spark, small_dir).join(
        jobs.corpus(spark, small_dir).select("line_id", "path"), "line_id").select("path", "word"))
    exact = collections.defaultdict(set)
    for path, word in words:
        exact[path].add(word)
        exact[None].add(word)
    got = dict(rows_of(jobs.approx_vocabulary_size(spark, small_dir)))
    assert set(got) == set(exact)
    for path, n in got.items():
        assert abs(n - len(exact[path])) <= 0.05 * len(exact[path])


def test_round_trips_equal_counts(spark, small_dir):
    expected = jobs.weighted_word_count(spark, small_dir)
    assert_same_bag(jobs.counts_bzip2(spark, small_dir), expected)
    assert_same_bag(jobs.counts_sequence_file(spark, small_dir), expected)
    assert_same_bag(jobs.merged_counts(spark, small_dir), jobs.weighted_word_count(spark, small_dir, weight=1))


def test_top_words_by_path_single_file_law(spark, small_dir):
    by_path = rows_of(jobs.top_words_by_path(spark, small_dir))
    paths = {p for p, *_ in by_path}
    if len(paths) == 1:
        assert [(w, c) for _, w, c, _ in by_path] == rows_of(jobs.top_words(spark, small_dir))
    assert all(1 <= r <= 100 for *_, r in by_path)


REFERENCE = {
    "weighted_word_count": (jobs.weighted_word_count, jobs.WEIGHTED_WORD_COUNT_SQL, False),
    "line_tokens": (jobs.line_tokens, jobs.LINE_TOKENS_SQL, False),
    "normalized_words": (jobs.normalized_words, jobs.NORMALIZED_WORDS_SQL, False),
    "word_frequencies": (jobs.word_frequencies, jobs.WORD_FREQUENCIES_SQL, False),
    "frequent_words": (jobs.frequent_words, jobs.FREQUENT_WORDS_SQL, False),
    "top_words": (jobs.top_words, jobs.TOP_WORDS_SQL, True),
    "document_top_words": (jobs.document_top_words, jobs.DOCUMENT_TOP_WORDS_SQL, True),
    "stopword_tokens": (jobs.stopword_tokens, jobs.STOPWORD_TOKENS_SQL, False),
    "stopword_vocabulary": (jobs.stopword_vocabulary, jobs.STOPWORD_VOCABULARY_SQL, False),
    "custom_stopword_tokens": (jobs.custom_stopword_tokens, jobs.CUSTOM_STOPWORD_TOKENS_SQL, False),
    "top_content_words": (jobs.top_content_words, jobs.TOP_CONTENT_WORDS_SQL, True),
    "pattern_word_count": (jobs.pattern_word_count, jobs.PATTERN_WORD_COUNT_SQL, False),
    "letter_range_counts": (jobs.letter_range_counts, jobs.LETTER_RANGE_COUNTS_SQL, False),
    "top_words_by_path": (jobs.top_words_by_path, jobs.TOP_WORDS_BY_PATH_SQL, False),
}


@pytest.mark.parametrize("name", sorted(REFERENCE))
def test_matches_reference_sql(spark, medium_dir, duck_medium, name):
    job, sql, ordered = REFERENCE[name]
    assert_same_bag(job(spark, medium_dir), duck_medium.sql(sql), ordered=ordered)
