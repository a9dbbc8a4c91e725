"""Document fingerprints that tell how two versions differ: invertible Bloom lookup tables of passages.

A text's passages (its lines, cut at sentence ends) are hashed into a small table of cells; each cell adds
up a count, the digests and a checksum of what fell into it.  Subtracting two tables cancels the passages
they share.  What is left is peeled: a cell with a single digest gives it away, which frees other cells,
until all differing digests are known.  When two texts differ too much for their tables, larger ones are
made of both and the subtraction is tried again.

A larger table is a row of small ones, and a passage's digest picks its own, so the work grows in
proportion to the number of passages.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .work import store

#: Cells of one table: a passage falls into one cell of each of three parts.
PARTS, PART_CELLS = 3, 10
#: Differing passages a table is meant for and peeling passes.
LOAD, PASSES = 15, 12
#: Neighbouring cells and tables that passages are split into first.
CELL_RUN, TABLE_RUN = 5, 8
#: Bytes of text that one range of neighbouring documents should hold.
RANGE_BYTES = 32 << 20


def passage_digests(text: Column) -> Column:
    """Distinct 64-bit digests of a text's passages; null and blank texts have none."""
    passages = F.filter(F.split(F.coalesce(text, F.lit("")), r"(?<=[.!?])\s+|\n+"), lambda p: p != "")
    return F.array_distinct(F.transform(passages, lambda p: F.xxhash64(p)))


#: SQL: the hash that places a digest ``k`` at one attempt, and the cells it falls into, as bits of an int.
_PLACE = "xxhash64(k, {attempt})"
_CELLS = " | ".join(f"shiftleft(1, {part * PART_CELLS} + int(pmod(shiftrightunsigned(p, {16 * part}), {PART_CELLS})))" for part in range(PARTS))


def _bins(items: str, count: str, width: int, in_run: str, in_bin: str, make: str) -> str:
    """SQL: ``make`` (of ``own``) for the items of each bin from 0 to ``count`` - 1.

    The items are first split into runs of ``width`` bins, ``in_run`` telling whether ``k`` belongs to the run
    that starts at bin ``r``, and then by ``in_bin`` into the bins ``b``.  So a long text's items are not
    looked at again for every bin.
    """
    bins = f"transform(sequence(r, least(r + {width}, {count}) - 1), b -> transform(array(filter(run, k -> {in_bin})), own -> {make})[0])"
    return f"flatten(transform(sequence(0, {count} - 1, {width}), r -> transform(array(filter({items}, k -> {in_run})), run -> {bins})[0]))"


def table(digests: str, tables: str = "1", attempt: int = 0) -> Column:
    """``tables`` (SQL) small tables of the digests in the column ``digests``; every attempt places them anew."""
    total = """aggregate(own, named_struct('n', 0, 'key', 0L, 'sum', 0L),
        (c, k) -> named_struct('n', c.n + 1, 'key', c.key ^ k.key, 'sum', c.sum ^ k.sum))"""
    cells = _bins("own", str(PARTS * PART_CELLS), CELL_RUN, f"(k.cells & shiftleft({(1 << CELL_RUN) - 1}, r)) != 0", "getbit(k.cells, b) = 1", total)
    entry = f"""transform(array({_PLACE.format(attempt=attempt)}), p ->
        named_struct('table', {table_of('p', tables)}, 'key', k, 'sum', xxhash64(k, -1), 'cells', {_CELLS}))[0]"""
    split = _bins("entries", tables, TABLE_RUN, f"k.table >= r and k.table < r + {TABLE_RUN}", "k.table = b", cells)
    return F.expr(f"transform(array(transform({digests}, k -> {entry})), entries -> {split})[0]")


def table_of(place: str, tables: str) -> str:
    return f"int(pmod(shiftrightunsigned({place}, 40), {tables}))"


def difference(left: str, right: str, attempt: int = 0) -> Column:
    """Subtract the right tables from the left ones and peel: struct(l, r, stuck).

    ``l`` and ``r`` count the digests found only on that side, ``stuck`` lists the tables that kept some.
    """
    pure = f"""array_distinct(transform(filter(s.cells, c -> abs(c.n) = 1 and c.sum = xxhash64(c.key, -1)),
        c -> transform(transform(array(c.key), k -> {_PLACE.format(attempt=attempt)}), p -> named_struct('n', c.n, 'key', c.key, 'sum', c.sum, 'cells', {_CELLS}))[0]))"""
    removed = """transform(s.cells, (c, i) -> if(c.n = 0 and c.key = 0, c, aggregate(filter(p, k -> getbit(k.cells, i) = 1), c,
        (c, k) -> named_struct('n', c.n - k.n, 'key', c.key ^ k.key, 'sum', c.sum ^ k.sum))))"""
    step = f"""if(s.done, s, transform(array({pure}), p -> if(size(p) = 0, named_struct('cells', s.cells, 'l', s.l, 'r', s.r, 'done', true),
        named_struct('cells', {removed}, 'l', s.l + size(filter(p, k -> k.n = 1)), 'r', s.r + size(filter(p, k -> k.n = -1)), 'done', false)))[0])"""
    peeled = f"""transform(zip_with({left}, {right}, (a, b) -> zip_with(a, b, (x, y) -> named_struct('n', x.n - y.n, 'key', x.key ^ y.key, 'sum', x.sum ^ y.sum))), d ->
        aggregate(sequence(1, {PASSES}), named_struct('cells', d, 'l', 0, 'r', 0, 'done', false), (s, i) -> {step},
            s -> named_struct('l', s.l, 'r', s.r, 'stuck', exists(s.cells, c -> c.n != 0 or c.key != 0 or c.sum != 0))))"""
    return F.expr(f"""transform(array({peeled}), tables -> named_struct(
        'l', aggregate(tables, 0, (a, s) -> a + if(s.stuck, 0, s.l)), 'r', aggregate(tables, 0, (a, s) -> a + if(s.stuck, 0, s.r)),
        'stuck', filter(transform(tables, (s, i) -> if(s.stuck, i, -1)), i -> i >= 0)))[0]""")


def fingerprint(digests: str) -> Column:
    """The cells of one table as text: a digest sum in hexadecimal and a count for each."""
    return F.array_join(F.transform(F.element_at(table(digests), 1), lambda c: F.concat(F.lower(F.hex(c["key"])), F.lit("."), c["n"].cast("string"))), " ")


def likeness(pairs: DataFrame, compared: dict[str, tuple[str, str, float]]) -> DataFrame:
    """``pairs`` without its digests but with each name of ``compared``: the share of passages two versions have in common.

    A name maps to the two columns of passage digests and to the share of them that may differ, which
    sizes the first tables.  The digests of tables that can't be peeled are tried again in tables with
    twice the room, until none is left.  Two versions without passages are alike (1).  All names are
    compared in one pass, and only digests that must be tried again are written.

    The tables are sized for each comparison; ``fingerprint`` prints one table of fixed size of the same digests.
    """
    digests = {c for left, right, _ in compared.values() for c in (left, right)}
    row = F.struct(F.lit(0).alias("row"), *(F.col(f"`{c}`") for c in pairs.columns if c not in digests and c not in compared))
    sides = [F.struct(F.size(a).alias("left"), F.size(b).alias("right"), F.lit(0).alias("only"), F.col(a).alias("l"), F.col(b).alias("r")).alias(f"{name}_") for name, (a, b, _) in compared.items()]
    open_, done, attempt = pairs.select(row.alias("row_"), *sides), None, 0
    while True:
        for name, (_, _, expected) in compared.items():
            side, l, r = F.col(f"{name}_"), f"{name}_.l", f"{name}_.r"
            load = LOAD / (expected if attempt == 0 else 2.0**attempt)
            made = open_.withColumn("tables_", F.greatest(F.lit(1), F.ceil((F.size(l) + F.size(r)) / load)).cast("int"))
            made = made.withColumns({"left_": table(l, "tables_", attempt), "right_": table(r, "tables_", attempt)})
            # generating the difference keeps the optimizer from repeating it for each of its fields
            peeled = made.select(*open_.columns, "tables_", F.explode(F.array(F.when(F.col(l).isNotNull(), difference("left_", "right_", attempt)))).alias("d_"))
            again = [F.when(F.size("d_.stuck") > 0, F.expr(f"filter({c}, k -> array_contains(d_.stuck, {table_of(_PLACE.format(attempt=attempt), 'tables_')}))")).alias(c[-1]) for c in (l, r)]
            only = side["only"] + F.coalesce("d_.l", F.lit(0))
            open_ = peeled.withColumn(f"{name}_", F.struct(side["left"].alias("left"), side["right"].alias("right"), only.alias("only"), *again)).drop("tables_", "d_")
        tried = store(open_, "sketch-likeness")
        unsettled = F.coalesce(*(F.col(f"{name}_.l") for name in compared)).isNotNull()
        shares = []
        for name in compared:
            side = F.col(f"{name}_")
            total, shared = side["left"] + side["right"], side["left"] - side["only"]
            shares.append(F.when(total == 0, 1.0).otherwise(shared / (total - shared)).alias(name))
        good = tried.where(~unsettled).select("row_.*", *shares).drop("row")
        done = good if done is None else done.union(good)
        open_ = tried.where(unsettled)
        if open_.isEmpty():
            return done
        attempt += 1


def with_next_text(docs: DataFrame) -> DataFrame:
    """(doc_id, text, next_text) by descending id, the first document following the last one.

    Rows that repeat an id follow by a hash of their text; null ids come last.  The table is cut into
    ranges of ids of a bounded size, so no task sorts more than one of them.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("tie", F.xxhash64("text"))
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = math.ceil(total / RANGE_BYTES)
    cuts = docs.agg(F.percentile_approx("doc_id", [i / ranges for i in range(1, ranges)], 100 * ranges)).first()[0] if ranges > 1 else []
    number = F.size(F.filter(F.array(*[F.lit(c).cast("long") for c in sorted(set(cuts or []))]), lambda c: c < F.col("doc_id"))) if cuts else F.lit(0)
    docs = docs.withColumn("range", F.when(F.col("doc_id").isNull(), -1).otherwise(number))
    # the first row of each range follows the last row of the range above it
    first = docs.groupBy("range").agg(F.max(F.struct("doc_id", "tie")).alias("top"))
    above = F.coalesce(F.lag("range").over(Window.orderBy(F.desc("range"))), F.min("range").over(Window.partitionBy()))
    first = store(first.select(above.alias("above"), F.col("top.doc_id").alias("top_id"), F.col("top.tie").alias("top_tie")), "range-tops")
    heads = store(
        docs.join(F.broadcast(first), F.col("doc_id").eqNullSafe(F.col("top_id")) & (F.col("tie") == F.col("top_tie")))  # one narrow row for each range
        .dropDuplicates(["above"]).select("above", F.col("text").alias("head")), "range-heads")
    order = Window.partitionBy("range").orderBy(F.desc_nulls_last("doc_id"), F.desc("tie"))
    return (
        docs.withColumn("follower", F.lead("text").over(order)).join(heads, F.col("range") == F.col("above"), "left")
        .select("doc_id", "text", F.coalesce("follower", "head").alias("next_text"))
    )
