"""Mixing sources to target weights by Pareto order sampling.

Each source gets a target number of words.  Every document is first taken as many whole times as the
target holds the source; what remains is a sample.  In that sample a document's rank is its random
odds divided by the odds of its inclusion, and the lowest ranks are taken until the remaining words
are reached, so the size of the sample is fixed and only its members are random.

Whether a document is taken depends only on its own row and one cut-off per source.  The text is
therefore never shuffled: two scans of the documents and aggregates over narrow rows are enough, and
a source that holds most of the corpus is spread over rank buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .work import store

#: Ranks are cut into this many equal ranges; only the range that holds a source's cut-off is sorted.
RANK_BUCKETS = 4096

#: The names this module adds while it works; a clashing column of the input is kept apart by its prefix.
_P = "mix_"


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; null counts as 0."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeats: float) -> DataFrame:
    """Target words of every source, from a table (source, words) with one row per source.

    Sources take the weights in turn, ordered by code point with null last, and share the words of the
    whole corpus.  A target stops at ``max_repeats`` times its source; the excess goes to the others by
    weight.  The windows below are over one row per source.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    ceiling = F.col("words") * F.lit(float(max_repeats))
    by_fill = Window.orderBy(ceiling / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    earlier = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    later = by_fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    # The level is the words per unit of weight once the sources before this one have hit their ceiling.
    # It rises up to the first source that stays below its ceiling, so the largest value is the true one.
    level = (F.sum("words").over(everything) - F.coalesce(F.sum(ceiling).over(earlier), F.lit(0.0))) / F.sum("weight").over(later)
    return (
        sizes.withColumn("weight", F.element_at(cycle, F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1))
        .withColumn("level", level)
        .withColumn("target", F.least(ceiling, F.max("level").over(everything) * F.col("weight")))
        .select("source", "words", "target")
    )


def mix(
    docs: DataFrame,
    weights: Sequence[float] = (5.0, 2.0, 1.0),
    max_repeats: float = 3.0,
    seed: int = 17,
    source: str = "source",
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """``docs`` with ``mix_size``, ``mix_source_size``, ``mix_target`` and ``mix_copies``.

    ``mix_copies`` says how often the document enters the mix, 0 to ``max_repeats`` rounded up.  The
    words taken from a source differ from its target by less than the document at the cut-off, and
    usually by a few words.
    Documents without words are taken 0 times.  A null source is a source of its own.  Rows that
    repeat exactly share one random draw and are taken or left together.  The draw depends on
    ``seed`` and the row alone, so every run gives the same mix.  An empty table gives an empty one.
    """
    draw = (F.xxhash64(F.lit(seed), F.col(doc_id), F.col(text)).bitwiseAND(F.lit((1 << 52) - 1)) + F.lit(0.5)) / F.lit(float(1 << 52))
    sized = docs.withColumns({f"{_P}size": word_count(F.col(text)), f"{_P}draw": draw})
    narrow = store(sized.select(F.col(source).alias("source"), F.col(f"{_P}size").alias("size"), F.col(f"{_P}draw").alias("draw")), "mix-sizes")
    totals = narrow.groupBy("source").agg(F.sum("size").alias("words"))
    targets = store(
        source_targets(totals, weights, max_repeats)
        .withColumn("whole", F.when(F.col("words") > 0, F.floor(F.col("target") / F.col("words"))).otherwise(0).cast("int"))
        .withColumn("rest", F.greatest(F.lit(0.0), F.col("target") - F.col("whole") * F.col("words")))
        .withColumn("inclusion", F.when(F.col("words") > 0, F.col("rest") / F.col("words")).otherwise(0.0)),
        "mix-targets",
    )
    ranked = (
        narrow.join(targets, narrow["source"].eqNullSafe(targets["source"]))
        .where((F.col("rest") > 0) & (F.col("size") > 0))
        .select(targets["source"], "size", "rest", _rank(F.col("draw"), F.col("inclusion")).alias("rank"))
        .withColumn("bucket", F.floor(F.col("rank") * RANK_BUCKETS))
    )
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = (
        ranked.groupBy("source", "bucket").agg(F.sum("size").alias("words"), F.first("rest").alias("rest"))
        .withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0)))
        .where((F.col("before") <= F.col("rest")) & (F.col("before") + F.col("words") > F.col("rest")))
        .select(F.col("source").alias("s"), F.col("bucket").alias("b"), "before")
    )
    inside = Window.partitionBy("source", "bucket").orderBy("rank", "size").rowsBetween(Window.unboundedPreceding, 0)
    reached = F.col("before") + F.sum("size").over(inside)
    cutoffs = store(
        ranked.join(buckets, F.col("source").eqNullSafe(F.col("s")) & (F.col("bucket") == F.col("b")))
        .withColumn("reached", reached)
        .groupBy(F.col("source").alias("s"))
        # the first document left out, and the words still missing before it
        .agg(F.min(F.when(F.col("reached") > F.col("rest"), F.col("rank"))).alias("cutoff"),
             (F.first("rest") - F.max(F.when(F.col("reached") <= F.col("rest"), F.col("reached")).otherwise(F.col("before")))).alias("gap")),
        "mix-cutoffs",
    )
    miss = F.abs(F.col("size") - F.col("gap"))
    fillers = (
        ranked.join(cutoffs, F.col("source").eqNullSafe(F.col("s")))
        .where((F.col("rank") >= F.col("cutoff")) & (miss < F.col("gap")))
        .groupBy("source").agg(F.min(F.struct(miss.alias("miss"), F.col("rank").alias("rank"))).alias("best"))
        .select(F.col("source").alias("f"), F.col("best.rank").alias("filler"))
    )
    cutoffs = cutoffs.join(fillers, F.col("s").eqNullSafe(F.col("f")), "left").select(F.col("s").alias("source"), "cutoff", "filler")
    per_source = targets.join(cutoffs, targets["source"].eqNullSafe(cutoffs["source"]), "left").select(
        targets["source"].alias(f"{_P}source"),
        F.col("words").alias(f"{_P}source_size"),
        F.col("target").alias(f"{_P}target"),
        F.col("whole").alias(f"{_P}whole"),
        F.col("inclusion").alias(f"{_P}inclusion"),
        F.coalesce("cutoff", F.when(F.col("rest") > 0, F.lit(2.0)).otherwise(0.0)).alias(f"{_P}cutoff"),
        F.coalesce("filler", F.lit(-1.0)).alias(f"{_P}filler"),
    )
    rank = _rank(F.col(f"{_P}draw"), F.col(f"{_P}inclusion"))
    extra = (F.col(f"{_P}inclusion") > 0) & ((rank < F.col(f"{_P}cutoff")) | (rank == F.col(f"{_P}filler")))
    copies = F.when(F.col(f"{_P}size") > 0, F.col(f"{_P}whole") + F.when(extra, 1).otherwise(0)).otherwise(0)
    return (
        sized.join(store(per_source, "mix-sources"), F.col(source).eqNullSafe(F.col(f"{_P}source")))
        .withColumn(f"{_P}copies", copies.cast("int"))
        .drop(f"{_P}draw", f"{_P}source", f"{_P}whole", f"{_P}inclusion", f"{_P}cutoff", f"{_P}filler")
    )


def _rank(draw: Column, inclusion: Column) -> Column:
    """Random odds over inclusion odds, mapped from (0, inf) to (0, 1) without changing the order."""
    mine = draw * (1 - inclusion)
    return mine / (mine + inclusion * (1 - draw))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: the columns of ``docs``, each document repeated as often as it is taken."""
    mixed = mix(docs, **options)
    return mixed.withColumn("mix_copy", F.explode(F.sequence(F.lit(1), F.col("mix_copies")))).where(F.col("mix_copies") > 0).select(*[F.col(f"`{c}`") for c in docs.columns])
