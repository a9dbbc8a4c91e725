"""Text jobs over a corpus of lines: counts, normalised words, stop words, top-k.

Each ``name(spark, data_dir)`` function reads the ``corpus_lines`` table
(``line_id, path, line_no, text``) of a data folder and returns the result
DataFrame.  The ``*_files`` functions are the command-line forms: they read
text files and write text output, failing if the output folder exists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import text as ops
from ..session import run_folder
from ..sinks.text import tab_lines, write_counts, write_lines, write_sequence_counts, write_tokens
from ..sources.text import read_counts, read_lines, read_sequence_counts
from ..tables import read_table


def corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "corpus_lines")


def corpus_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(word)``: every raw token of the corpus."""
    return ops.token_bag(corpus(spark, data_dir))


def weighted_word_count(spark: SparkSession, data_dir: str, weight: int = 2) -> DataFrame:
    """Each distinct raw token with ``weight`` times its occurrences (case and punctuation kept)."""
    return ops.word_count(corpus_tokens(spark, data_dir), weight=weight)


def line_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(line_id, position, token)`` for every token of every line."""
    return ops.line_tokens(corpus(spark, data_dir))


def normalized_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(line_id, position, token, word)`` for tokens whose normalised word is not empty."""
    return ops.normalized_words(line_tokens(spark, data_dir))


def word_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each normalised word, no threshold."""
    return ops.word_frequencies(corpus_tokens(spark, data_dir))


def frequent_words(spark: SparkSession, data_dir: str, more_than: int = 5) -> DataFrame:
    """Normalised words seen more than ``more_than`` times."""
    return ops.frequent_words(word_frequencies(spark, data_dir), more_than)


def top_words(spark: SparkSession, data_dir: str, k: int = 100, more_than: int = 5) -> DataFrame:
    """The ``k`` most frequent normalised words among those seen more than ``more_than`` times."""
    return ops.top_words(corpus_tokens(spark, data_dir), k=k, more_than=more_than)


def document_top_words(spark: SparkSession, data_dir: str, k: int = 100, more_than: int = 5) -> DataFrame:
    """The top-words job over the ``text`` column of the ``documents`` table."""
    docs = read_table(spark, data_dir, "documents")
    return ops.top_words(ops.token_bag(docs, "text"), k=k, more_than=more_than)


def stopword_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased tokens that are not default stop words, duplicates kept."""
    return ops.remove_stopwords(corpus_tokens(spark, data_dir))


def stopword_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct lower-cased tokens that are not default stop words."""
    return ops.remove_stopwords(corpus_tokens(spark, data_dir), distinct=True)


def custom_stopword_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased tokens not in the user-maintained ``stop_words`` table, duplicates kept."""
    stops = read_table(spark, data_dir, "stop_words")
    return ops.remove_stopwords_table(corpus_tokens(spark, data_dir), stops)


def top_content_words(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent lower-cased tokens once default stop words are removed."""
    return ops.top_k(ops.word_count(stopword_tokens(spark, data_dir), weight=1), k)


def pattern_word_count(spark: SparkSession, data_dir: str, pattern: str = "h(.*)", weight: int = 2) -> DataFrame:
    """Weighted counts of the raw tokens that match ``pattern`` in full."""
    return ops.pattern_word_count(corpus_tokens(spark, data_dir), pattern, weight=weight)


def letter_range_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw tokens counted in buckets ``A_M`` / ``N_Z`` by the upper-cased token."""
    return ops.letter_range_counts(corpus_tokens(spark, data_dir))


def top_words_by_path(spark: SparkSession, data_dir: str, k: int = 100, more_than: int = 5) -> DataFrame:
    """Per input file, its ``k`` most frequent normalised words seen more than ``more_than`` times."""
    lines = corpus(spark, data_dir)
    words = lines.select("path", F.explode(ops.tokens("text")).alias("token"))
    counts = (
        words.groupBy("path", ops.normalize_word("token").alias("word")).count()
        .where((F.col("word") != "") & (F.col("count") > F.lit(more_than)))
    )
    return ops.top_k_per_group(counts, "path", k).select("path", "word", "count", "rank")


def distinctive_words(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` words that set each document apart most from the others in its language."""
    return ops.distinctive_words(read_table(spark, data_dir, "documents"), k)


def path_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(path, word)``: the normalised words of every file."""
    tokens = corpus(spark, data_dir).select("path", F.explode(ops.tokens("text")).alias("token"))
    return tokens.select("path", ops.normalize_word("token").alias("word")).where(F.col("word") != "")


def approx_top_words(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Estimated top ``k`` normalised words, from one sketch for each file (error at most 0.035% of all words)."""
    return ops.top_words_of_sketches(ops.top_word_sketches(path_words(spark, data_dir), "path"), k)


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct normalised words per file, and (path NULL) for the whole corpus."""
    return ops.approx_distinct_words(path_words(spark, data_dir), "path")


# --- jobs that write and read back ------------------------------------------------------------

def merged_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the even and odd ``line_id`` halves apart, write both, read back and merge."""
    lines = corpus(spark, data_dir)
    folder = run_folder(spark, "merged-counts")
    for name, parity in (("even", 0), ("odd", 1)):
        half = lines.where(F.pmod(F.col("line_id"), F.lit(2)) == parity)
        write_counts(ops.word_count(ops.token_bag(half), weight=1), f"{folder}/{name}")
    return ops.merge_counts(read_counts(spark, f"{folder}/*/part-*"))


def word_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus's inverted index, written in word order so that a lookup reads few row groups."""
    path = f"{run_folder(spark, 'word-index')}/index"
    ops.word_index(corpus(spark, data_dir)).orderBy("word", "path").write.parquet(path)
    return spark.read.parquet(path)


def common_phrases(spark: SparkSession, data_dir: str, more_than: int = 5) -> DataFrame:
    """Two-word phrases of the corpus, how often they occur and how much more often than chance."""
    path = f"{run_folder(spark, 'phrases')}/counts"
    ops.neighbour_pairs(corpus(spark, data_dir)).groupBy("first_word", "second_word").count().write.parquet(path)
    return ops.phrase_lift(spark.read.parquet(path), more_than)


def counts_bzip2(spark: SparkSession, data_dir: str, weight: int = 2) -> DataFrame:
    """Weighted counts written as bzip2-compressed text and read back."""
    folder = run_folder(spark, "counts-bzip2")
    write_counts(weighted_word_count(spark, data_dir, weight), f"{folder}/counts", compression="bzip2")
    return read_counts(spark, f"{folder}/counts/part-*")


def counts_sequence_file(spark: SparkSession, data_dir: str, weight: int = 2) -> DataFrame:
    """Weighted counts written as a Text/LongWritable SequenceFile and read back."""
    folder = run_folder(spark, "counts-sequence")
    write_sequence_counts(weighted_word_count(spark, data_dir, weight), f"{folder}/counts")
    return read_sequence_counts(spark, f"{folder}/counts")


# --- command-line forms -----------------------------------------------------------------------

def weighted_word_count_files(spark: SparkSession, inputs: list[str], output: str, weight: int = 2) -> None:
    """Read text files, write ``word<TAB>count`` lines sorted by word."""
    counts = ops.word_count(ops.token_bag(read_lines(spark, *inputs)), weight=weight)
    write_counts(counts, output, sort=True)


def top_words_files(spark: SparkSession, inputs: list[str], output: str, k: int = 100, more_than: int = 5) -> None:
    """Read text files, write the top words as ``word<TAB>count`` lines, highest count first."""
    top = ops.top_words(ops.token_bag(read_lines(spark, *inputs)), k=k, more_than=more_than)
    write_lines(tab_lines(top.coalesce(1), "word", "count"), output)


def stopword_tokens_files(spark: SparkSession, inputs: list[str], output: str, distinct: bool = False) -> None:
    """Read text files, write the non-stop-word tokens one per line in byte order."""
    words = ops.remove_stopwords(ops.token_bag(read_lines(spark, *inputs)), distinct=distinct)
    write_tokens(words, output)


# --- reference SQL (DuckDB, tables as views under their names) ----------------------------------
# DuckDB's lower() lacks two full-Unicode rules that Spark applies: dotted capital I lowers to
# i + U+0307, and a capital sigma ending a word lowers to the final form.  The fragments below add
# them so that the reference SQL states the same results.

_FULL_LOWER = "regexp_replace(lower(replace({x}, 'İ', 'i̇')), '(\\pL)σ(\\PL|$)', '\\1ς\\2', 'g')"
_TOKENS = "regexp_extract_all(text, '[^ \t\n\r\f]+')"
_NORMALIZE = (
    "CASE WHEN contains(token, '''s') THEN regexp_extract(token, '^''?[^'']*', 0) "
    "ELSE regexp_replace(token, '[^a-zA-Z]', '', 'g') END"
)
_CORPUS_TOKENS = f"(SELECT unnest({_TOKENS}) AS token FROM corpus_lines)"
_CORPUS_WORDS = (
    f"(SELECT {_FULL_LOWER.format(x=_NORMALIZE)} AS word FROM {_CORPUS_TOKENS}) "
    "WHERE word <> ''"
)
_STOP_LIST = "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in ops.DEFAULT_STOP_WORDS) + "]"
_LOWER_TOKENS = f"(SELECT {_FULL_LOWER.format(x='token')} AS word FROM {_CORPUS_TOKENS})"

WEIGHTED_WORD_COUNT_SQL = f"SELECT token AS word, count(*) * 2 AS count FROM {_CORPUS_TOKENS} GROUP BY token"

TOKEN_COUNT_SQL = f"SELECT token AS word, count(*) AS count FROM {_CORPUS_TOKENS} GROUP BY token"

LINE_TOKENS_SQL = f"""
SELECT line_id, CAST(unnest(range(len(toks))) AS INTEGER) AS position, unnest(toks) AS token
FROM (SELECT line_id, {_TOKENS} AS toks FROM corpus_lines)
"""

NORMALIZED_WORDS_SQL = f"""
SELECT * FROM (
  SELECT line_id, position, token, {_FULL_LOWER.format(x=_NORMALIZE)} AS word FROM ({LINE_TOKENS_SQL})
) WHERE word <> ''
"""

WORD_FREQUENCIES_SQL = f"SELECT word, count(*) AS count FROM {_CORPUS_WORDS} GROUP BY word"

FREQUENT_WORDS_SQL = f"SELECT word, count(*) AS count FROM {_CORPUS_WORDS} GROUP BY word HAVING count(*) > 5"

TOP_WORDS_SQL = FREQUENT_WORDS_SQL + " ORDER BY count DESC, word LIMIT 100"

DOCUMENT_TOP_WORDS_SQL = TOP_WORDS_SQL.replace("FROM corpus_lines", "FROM documents")

STOPWORD_TOKENS_SQL = f"SELECT word FROM {_LOWER_TOKENS} WHERE NOT list_contains({_STOP_LIST}, word)"

STOPWORD_VOCABULARY_SQL = f"SELECT DISTINCT word FROM ({STOPWORD_TOKENS_SQL})"

CUSTOM_STOPWORD_TOKENS_SQL = f"""
SELECT word FROM {_LOWER_TOKENS}
WHERE word NOT IN (SELECT {_FULL_LOWER.format(x='trim(word)')} FROM stop_words WHERE word IS NOT NULL)
"""

TOP_CONTENT_WORDS_SQL = (
    f"SELECT word, count(*) AS count FROM ({STOPWORD_TOKENS_SQL}) GROUP BY word ORDER BY count DESC, word LIMIT 100"
)

PATTERN_WORD_COUNT_SQL = (
    f"SELECT token AS word, count(*) * 2 AS count FROM {_CORPUS_TOKENS} "
    "WHERE regexp_full_match(token, 'h(.*)', 's') GROUP BY token"
)

LETTER_RANGE_COUNTS_SQL = (
    f"SELECT CASE WHEN upper(token) < 'N' THEN 'A_M' ELSE 'N_Z' END AS bucket, count(*) AS count "
    f"FROM {_CORPUS_TOKENS} GROUP BY bucket"
)

WORD_INDEX_SQL = f"""
SELECT word, path, count(*) AS occurrences, list_sort(list_distinct(list(line_no))) AS line_nos
FROM (
  SELECT path, line_no, {_FULL_LOWER.format(x=_NORMALIZE)} AS word
  FROM (SELECT path, line_no, unnest({_TOKENS}) AS token FROM corpus_lines)
) WHERE word <> '' GROUP BY word, path
"""

DISTINCTIVE_WORDS_SQL = f"""
WITH counts AS (
    SELECT doc_id, lang, word, count(*) AS count FROM (
      SELECT doc_id, lang, {_FULL_LOWER.format(x=_NORMALIZE)} AS word
      FROM (SELECT doc_id, lang, unnest({_TOKENS}) AS token FROM documents)
    ) WHERE word <> '' GROUP BY ALL),
  totals AS (SELECT lang, count(DISTINCT doc_id) AS total FROM counts GROUP BY lang),
  scored AS (
    SELECT doc_id, word, count, round(count * ln(total / count(*) OVER (PARTITION BY counts.lang, word)), 6) AS score
    FROM counts JOIN totals ON counts.lang IS NOT DISTINCT FROM totals.lang)
SELECT doc_id, word, CAST(rank AS INTEGER) AS rank, count, score
FROM (SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY score DESC, word) AS rank FROM scored) WHERE rank <= 10
"""

TOP_WORDS_BY_PATH_SQL = f"""
SELECT path, word, count, CAST(rank AS INTEGER) AS rank FROM (
  SELECT path, word, count, row_number() OVER (PARTITION BY path ORDER BY count DESC, word) AS rank
  FROM (
    SELECT path, word, count(*) AS count FROM (
      SELECT path, {_FULL_LOWER.format(x=_NORMALIZE)} AS word
      FROM (SELECT path, unnest({_TOKENS}) AS token FROM corpus_lines)
    ) WHERE word <> '' GROUP BY path, word HAVING count(*) > 5
  )
) WHERE rank <= 100
"""
