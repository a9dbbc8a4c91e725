"""Text operators: tokens, word counts, normalised words, stop words and top-k.

Every operator is a DataFrame-to-DataFrame function.  Counting relies on
Spark's partial (map-side) aggregation, so a very frequent word or one huge
file never lands whole in one task; top-k lists use ``TakeOrderedAndProject``
or, per group, a window rank filter that Spark turns into a partial limit
before the shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import (
    DEFAULT_STOP_WORDS,
    full_match,
    letter_bucket,
    normalize_word,
    tokens,
)

#: A word is common in a language if at least one in so many of its documents has it.
COMMON_SHARE = 1000
#: Parts into which the texts of one input split are dealt, since a text's counted words take many times its room.
PARTS_PER_SPLIT = 16


def token_bag(lines: DataFrame, text_col: str = "text") -> DataFrame:
    """One row ``(word)`` per raw token occurrence of ``text_col``."""
    return lines.select(F.explode(tokens(text_col)).alias("word"))


def line_tokens(lines: DataFrame, text_col: str = "text", id_col: str = "line_id") -> DataFrame:
    """One row ``(id_col, position, token)`` per token, position 0-based within its line."""
    return lines.select(
        id_col, F.posexplode(tokens(text_col)).alias("position", "token")
    ).withColumn("position", F.col("position").cast("int"))


def normalized_words(tokens_df: DataFrame, token_col: str = "token") -> DataFrame:
    """Adds ``word`` (the top-words normalisation) and drops tokens whose word is empty."""
    return tokens_df.withColumn("word", normalize_word(token_col)).where(F.col("word") != "")


def word_count(words: DataFrame, word_col: str = "word", weight: int = 2) -> DataFrame:
    """``(word, count)``: ``weight`` times the occurrences of each distinct word."""
    counted = words.groupBy(F.col(word_col).alias("word")).count()
    if weight == 1:
        return counted
    return counted.select("word", (F.col("count") * F.lit(weight)).cast("bigint").alias("count"))


def word_frequencies(tokens_df: DataFrame, token_col: str = "word") -> DataFrame:
    """``(word, count)`` of normalised words.

    The normalisation is computed once per token and the empty word is removed
    after aggregation, so the regular expressions are not evaluated twice.
    """
    counted = tokens_df.groupBy(normalize_word(token_col).alias("word")).count()
    return counted.where(F.col("word") != "")


def frequent_words(counts: DataFrame, more_than: int = 5) -> DataFrame:
    """Rows of ``counts`` whose count is strictly greater than ``more_than``."""
    return counts.where(F.col("count") > F.lit(more_than))


def top_k(counts: DataFrame, k: int = 100, measure: str = "count", key: str = "word") -> DataFrame:
    """The ``k`` rows with the largest ``measure``, ties by ``key`` ascending."""
    return counts.orderBy(F.desc(measure), F.asc(key)).limit(k)


def top_words(tokens_df: DataFrame, token_col: str = "word", k: int = 100, more_than: int = 5) -> DataFrame:
    """The top-words job: normalise, count, keep counts above ``more_than``, top ``k``."""
    return top_k(frequent_words(word_frequencies(tokens_df, token_col), more_than), k)


def top_k_per_group(counts: DataFrame, group: str, k: int = 100, measure: str = "count",
                    key: str = "word") -> DataFrame:
    """Per ``group``, the ``k`` rows with the largest ``measure`` plus a 1-based ``rank``.

    The order is total (``measure`` descending, ``key`` ascending), so
    ``row_number`` equals the rank.  Spark plans the ``rank <= k`` filter as a
    partial window group limit before the exchange, so a hot group ships at most
    ``k`` rows per input partition.
    """
    w = Window.partitionBy(group).orderBy(F.desc(measure), F.asc(key))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .withColumn("rank", F.col("rank").cast("int"))
    )


def word_index(lines: DataFrame) -> DataFrame:
    """``(word, path, occurrences, line_nos)``: where each normalised word occurs, line numbers ascending.

    Occurrences are first added up per line, so a frequent word reaches its final
    task as one row for each line.  Words are dealt out before that: a line seldom repeats
    one, so counting where the lines are read would only hold a whole file's words in memory.
    """
    words = lines.select("path", "line_no", F.explode(tokens("text")).alias("token"))
    words = words.select(normalize_word("token").alias("word"), "path", "line_no").where(F.col("word") != "")
    by_line = words.repartition("word", "path", "line_no").groupBy("word", "path", "line_no").count()
    return by_line.groupBy("word", "path").agg(
        F.sum("count").alias("occurrences"), F.sort_array(F.collect_list("line_no")).alias("line_nos"))


def distinctive_words(docs: DataFrame, k: int = 10) -> DataFrame:
    """``(doc_id, word, rank, count, score)``: each document's ``k`` words of highest tf-idf within its language.

    A NULL language is one of its own.  Texts are dealt out by document once, which is less to move
    than their words, and counted there.  Of the words common in a language only a document's best
    ``k`` can be among its results, so only these and the rare words meet the document frequencies.
    """
    texts = docs.select("doc_id", "lang", "text")
    texts = texts.repartition(PARTS_PER_SPLIT * texts.rdd.getNumPartitions(), "doc_id")
    words = texts.select("doc_id", "lang", F.explode(tokens("text")).alias("token"))
    counts = words.groupBy("doc_id", "lang", normalize_word("token").alias("word")).count().where(F.col("word") != "")
    total = counts.select("doc_id", F.col("lang").alias("of_lang")).distinct().groupBy("of_lang").agg(F.count("*").alias("total"))
    known = counts.groupBy("lang", "word").agg(F.count("*").alias("documents"))
    known = known.join(total, F.col("lang").eqNullSafe(F.col("of_lang"))).select(
        "of_lang", F.col("word").alias("of_word"), F.log(F.col("total") / F.col("documents")).alias("rarity"))
    same_word = (F.col("word") == F.col("of_word")) & F.col("lang").eqNullSafe(F.col("of_lang"))
    score = F.round(F.col("count") * F.col("rarity"), 6)
    # at most COMMON_SHARE times the mean number of a document's words, for each language
    common = F.broadcast(known.where(F.col("rarity") <= math.log(COMMON_SHARE)))
    rated = counts.join(common, same_word, "left").select("doc_id", "lang", "word", "count", score.alias("score"))
    best = Window.partitionBy("doc_id", F.col("score").isNull()).orderBy(F.desc("score"), "word")
    able = rated.withColumn("place", F.row_number().over(best)).where(F.col("score").isNull() | (F.col("place") <= k))
    scored = able.select("doc_id", "lang", "word", "count").join(known, same_word).select("doc_id", "word", "count", score.alias("score"))
    return top_k_per_group(scored, "doc_id", k, measure="score").select("doc_id", "word", "rank", "count", "score")


def neighbour_pairs(lines: DataFrame, block_lines: int = 10_000) -> DataFrame:
    """``(first_word, second_word)`` for each two normalised words that follow each other in a file, line ends ignored.

    ``lines`` has path, line_no, line_id and text.  Lines meet their successors in blocks of ``block_lines``, and
    blocks through one row each, so a file that holds much of the corpus is not sorted in one task.
    """
    words = F.filter(F.transform(tokens("text"), normalize_word), lambda w: w != "")
    own = lines.select("path", F.floor(F.col("line_no") / block_lines).alias("block"), F.struct("line_no", "line_id").alias("place"), words.alias("words")).where(F.size("words") > 0)
    inside = own.select(F.explode(F.arrays_zip(F.slice("words", F.lit(1), F.size("words") - 1).alias("a"), F.slice("words", 2, 1_000_000_000).alias("b"))).alias("p")).select("p.a", "p.b")
    ends = own.select("path", "block", "place", F.element_at("words", 1).alias("first"), F.element_at("words", -1).alias("last"))
    following = lambda rows, *keys, order: rows.select(F.col("last").alias("a"), F.lead("first").over(Window.partitionBy(*keys).orderBy(order)).alias("b"))
    blocks = ends.groupBy("path", "block").agg(F.min_by("first", "place").alias("first"), F.max_by("last", "place").alias("last"))
    between = following(ends, "path", "block", order="place").union(following(blocks, "path", order="block")).where("b is not null")
    return inside.union(between).toDF("first_word", "second_word")


def phrase_lift(counts: DataFrame, more_than: int = 5) -> DataFrame:
    """``(first_word, second_word, count, lift)`` of pairs counted more than ``more_than`` times.

    ``lift`` is how much more often than chance the second word follows the first.
    """
    starts = counts.groupBy("first_word").agg(F.sum("count").alias("starts"))
    stops = counts.groupBy("second_word").agg(F.sum("count").alias("stops"))
    total = F.broadcast(counts.agg(F.sum("count").alias("total")))  # a single row
    frequent = counts.where(F.col("count") > more_than).join(starts, "first_word").join(stops, "second_word").join(total)
    lift = F.col("count") * F.col("total").cast("double") / (F.col("starts") * F.col("stops").cast("double"))
    return frequent.select("first_word", "second_word", "count", lift.alias("lift"))


def lower_tokens(tokens_df: DataFrame, token_col: str = "word") -> DataFrame:
    """``(word)`` lower-cased by full Unicode rules."""
    return tokens_df.select(F.lower(F.col(token_col)).alias("word"))


def remove_stopwords(tokens_df: DataFrame, token_col: str = "word",
                     stop_words: Iterable[str] = DEFAULT_STOP_WORDS, distinct: bool = False) -> DataFrame:
    """Lower-cased tokens that are not exactly one of ``stop_words``.

    The list becomes a hashed set literal (``InSet``) in the filter.  Duplicates
    are kept unless ``distinct`` is set.
    """
    words = lower_tokens(tokens_df, token_col).where(~F.col("word").isin(list(stop_words)))
    return words.distinct() if distinct else words


def clean_stop_list(stop_table: DataFrame, word_col: str = "word") -> DataFrame:
    """A user stop-word table as distinct trimmed, lower-cased, non-empty words."""
    w = F.lower(F.regexp_replace(F.col(word_col), r"(?U)^\s+|\s+$", ""))
    return stop_table.select(w.alias("word")).where(F.col("word").isNotNull() & (F.col("word") != "")).distinct()


def remove_stopwords_table(tokens_df: DataFrame, stop_table: DataFrame, token_col: str = "word",
                           word_col: str = "word") -> DataFrame:
    """Lower-cased tokens not in a stop-word table (anti join).

    Adaptive execution broadcasts the cleaned list if it turns out small.
    """
    words = lower_tokens(tokens_df, token_col)
    return words.join(clean_stop_list(stop_table, word_col), on="word", how="left_anti")


def merge_counts(*counts: DataFrame) -> DataFrame:
    """One ``(word, count)`` per word: the sum over all inputs."""
    union = counts[0]
    for other in counts[1:]:
        union = union.unionByName(other)
    return union.groupBy("word").agg(F.sum("count").cast("bigint").alias("count"))


def letter_range_counts(tokens_df: DataFrame, token_col: str = "word") -> DataFrame:
    """``(bucket, count)`` with buckets ``A_M`` and ``N_Z`` by the upper-cased token."""
    return tokens_df.groupBy(letter_bucket(token_col).alias("bucket")).count()


def pattern_word_count(tokens_df: DataFrame, pattern: str = "h(.*)", token_col: str = "word",
                       weight: int = 2) -> DataFrame:
    """Weighted counts of the tokens that ``pattern`` matches in full."""
    return word_count(tokens_df.where(full_match(token_col, pattern)), token_col, weight)


# --- approximate counting -------------------------------------------------------------------

def top_word_sketches(words: DataFrame, group: str, word_col: str = "word", tracked: int = 10_000) -> DataFrame:
    """``(group, sketch)``: a frequent-items sketch of the words of each group.

    Sketches of any groups add up, so stored ones answer for new selections of files without their texts.
    With ``tracked`` words a count is off by at most 3.5 / ``tracked`` of all words.
    """
    return words.groupBy(group).agg(F.expr(f"approx_top_k_accumulate(`{word_col}`, {tracked})").alias("sketch"))


def top_words_of_sketches(sketches: DataFrame, k: int = 100, tracked: int = 10_000) -> DataFrame:
    """``(word, count)``: the estimated top ``k`` words of everything that ``top_word_sketches`` have seen."""
    merged = sketches.agg(F.expr(f"approx_top_k_combine(sketch, {tracked})").alias("sketch"))
    top = merged.select(F.explode(F.expr(f"approx_top_k_estimate(sketch, {k})")).alias("t"))
    return top.select(F.col("t.item").alias("word"), F.col("t.count").alias("count"))


def approx_distinct_words(words: DataFrame, group: str, word_col: str = "word", lg_k: int = 14) -> DataFrame:
    """Estimated distinct words per ``group`` plus a NULL-group row for all groups.

    One HyperLogLog sketch per group is built with partial aggregation; a
    rollup over that small sketch table unions them into the total, so the
    words are read once.  With ``lg_k = 14`` the relative standard error is
    below 1%.
    """
    sketches = words.groupBy(group).agg(F.hll_sketch_agg(F.col(word_col), lg_k).alias("sketch"))
    rolled = sketches.rollup(group).agg(F.hll_union_agg("sketch").alias("sketch"))
    return rolled.select(group, F.hll_sketch_estimate("sketch").alias("distinct_words"))
