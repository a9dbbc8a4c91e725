"""Tick operators: decode a message topic, validate, window means, keyed-store resolution.

All of them work on batch DataFrames; the decoding and windowing ones also work
on streaming DataFrames.  Aggregations group by (window, symbol) or
(symbol, time), so a hot symbol spreads over its many windows, and every
aggregate used (``avg``, ``max``, ``min``, ``percentile_approx``) is
partial-aggregated before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.ticks import (
    encode_average,
    encode_tick,
    field_texts,
    parse_body,
    plain_text,
    tick_fields,
    to_epoch_millis,
    trace_id_for,
)

# Columns that order messages by arrival.
ARRIVAL_ORDER = ("arrival", "partition", "offset")


def decode_messages(messages: DataFrame) -> DataFrame:
    """Adds the decoded tick fields and a ``reason`` (NULL for a valid tick) to raw messages.

    ``reason`` is the first that applies: ``bad_encoding``, ``not_json``,
    ``missing_field`` (symbol, last_time or price absent or null) or
    ``bad_value`` (a field of the wrong form).
    """
    utf8, rec = parse_body("value")
    kept = ["topic", "partition", "offset", F.col("timestamp").alias("arrival"), "value"]
    parsed = messages.select(*kept, utf8.alias("utf8"), rec.alias("rec"))
    # behind a generator every value is derived once, however often it is used later
    once = lambda value: F.explode(F.array(value))
    texts = parsed.select("topic", "partition", "offset", "arrival", "value", "utf8", F.col("rec").isNotNull().alias("is_object"), once(field_texts("rec")).alias("texts"))
    typed = texts.select("topic", "partition", "offset", "arrival", "value", "utf8", "is_object", once(tick_fields("texts")).alias("t"))
    reason = (
        F.when(~F.col("utf8"), "bad_encoding")
        .when(~F.col("is_object"), "not_json")
        .when(F.col("t.missing"), "missing_field")
        .when(F.col("t.symbol").isNull() | F.col("t.trade_time").isNull() | F.col("t.price").isNull(), "bad_value")
    )
    return typed.select(
        "topic", "partition", "offset", "arrival",
        "t.symbol", "t.trade_time", "t.price", "t.trace_id", "t.parent_span_id", "t.is_sampled",
        reason.alias("reason"), "value",
    )


TICK_COLUMNS = (
    "partition", "offset", "arrival", "symbol", "trade_time", "price", "trace_id", "parent_span_id", "is_sampled",
)


def valid_ticks(decoded: DataFrame) -> DataFrame:
    """Valid ticks of decoded messages (streaming-safe: no de-duplication)."""
    return decoded.where(F.col("reason").isNull())


def once_per_message(messages: DataFrame) -> DataFrame:
    """Messages without the copies of a (topic, partition, offset).

    Raw bodies are hardly larger than decoded ones, so copies go first: each body is
    then decoded once, and decoding spreads over all partitions of the shuffle.
    """
    return messages.dropDuplicates(["topic", "partition", "offset"])


def tick_records(messages: DataFrame, keep_value: bool = False) -> DataFrame:
    """One row per valid message (a message is one topic/partition/offset; copies collapse)."""
    cols = list(TICK_COLUMNS) + (["value"] if keep_value else [])
    return valid_ticks(decode_messages(once_per_message(messages))).select(*cols)


def tick_rejections(messages: DataFrame) -> DataFrame:
    """``(partition, offset, arrival, reason)`` of each message that is not a valid tick."""
    decoded = decode_messages(once_per_message(messages))
    return decoded.where(F.col("reason").isNotNull()).select("partition", "offset", "arrival", "reason")


def window_average(ticks: DataFrame, every: str = "5 seconds", time_col: str = "trade_time",
                   prefix: str = "window") -> DataFrame:
    """Mean price per symbol per tumbling window of ``time_col``, aligned to the epoch."""
    grouped = ticks.groupBy(F.window(time_col, every).alias("w"), "symbol").agg(F.avg("price").alias("average"))
    return grouped.select(
        F.col("w.start").alias(f"{prefix}_start"),
        F.col("w.end").alias(f"{prefix}_end"),
        "symbol",
        "average",
    )


def average_messages(averages: DataFrame) -> DataFrame:
    """``(symbol, window_start, value)`` with ``value`` the JSON average message."""
    return averages.select(
        "symbol", "window_start", encode_average("symbol", "average", "window_end").alias("value")
    )


def latest_per_key(ticks: DataFrame, order_cols=ARRIVAL_ORDER, price_type: str = "float") -> DataFrame:
    """Last write wins per (symbol, trade_time): the price of the row greatest in ``order_cols``.

    ``max`` over a struct of the ordering columns and the price is combined
    before the shuffle, and copies of a message don't change it.
    """
    last = F.max(F.struct(*[F.col(c) for c in order_cols], F.col("price").alias("price")))
    resolved = ticks.groupBy("symbol", "trade_time").agg(last.alias("last"))
    return resolved.select("symbol", "trade_time", F.col("last.price").cast(price_type).alias("price"))


def deduplicated_ticks(messages: DataFrame) -> DataFrame:
    """Valid ticks, of each distinct message body only the copy that arrived first.

    Bodies are compared before they are decoded, so each is decoded once.
    """
    first = messages.groupBy("value").agg(F.min(F.struct("timestamp", "partition", "offset", "topic")).alias("first"))
    decoded = decode_messages(first.select("first.*", "value"))
    return valid_ticks(decoded).select("partition", "offset", "arrival", "symbol", "trade_time", "price")


def late_ticks(ticks: DataFrame, delay_seconds: float = 10.0, bucket: str = "1 minute") -> DataFrame:
    """Ticks whose trade time is more than ``delay_seconds`` behind the newest earlier arrival.

    The running maximum over the arrival order is split in two: within each
    arrival ``bucket`` a window over that bucket only, and across buckets a
    prefix maximum over the small one-row-per-bucket table.  No task holds
    more than one bucket.
    """
    t = ticks.withColumn("bucket", F.window("arrival", bucket).getField("start"))
    order = [F.col(c) for c in ARRIVAL_ORDER]
    in_bucket = Window.partitionBy("bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    t = t.withColumn("local_newest", F.max("trade_time").over(in_bucket))

    per_bucket = ticks.groupBy(F.window("arrival", bucket).getField("start").alias("bucket")).agg(
        F.max("trade_time").alias("bucket_newest")
    )
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_bucket.select("bucket", F.max("bucket_newest").over(before).alias("earlier_newest"))

    joined = t.join(prefix, "bucket", "left")
    newest = F.greatest("local_newest", "earlier_newest")
    behind = (F.unix_micros(newest) - F.unix_micros("trade_time")) / F.lit(1e6)
    late = joined.withColumn("behind_seconds", behind).where(F.col("behind_seconds") > F.lit(float(delay_seconds)))
    return late.select("partition", "offset", "symbol", "trade_time", "arrival", "behind_seconds")


def tick_gaps(ticks: DataFrame, minutes: float = 60.0) -> DataFrame:
    """``(symbol, gap_start, gap_end, gap_minutes)`` between neighbouring trade times more than ``minutes`` apart.

    A symbol whose last tick is that much older than the newest tick of all has an
    open gap, with a NULL ``gap_end``.  Times are first looked at hour by hour, so a
    symbol with most of the ticks is not sorted in one task.
    """
    hour = F.date_trunc("hour", "trade_time").alias("hour")
    times = ticks.groupBy("symbol", hour, "trade_time").agg(F.lit(1).alias("one"))
    inside = Window.partitionBy("symbol", "hour").orderBy("trade_time")
    steps = times.select("symbol", F.col("trade_time").alias("gap_start"), F.lead("trade_time").over(inside).alias("gap_end"))
    # one row for each symbol and hour joins the hours; the last hour meets the newest tick of all
    hours = ticks.groupBy("symbol", hour).agg(F.min("trade_time").alias("first"), F.max("trade_time").alias("last"))
    across = hours.select("symbol", F.col("last").alias("gap_start"), F.lead("first").over(Window.partitionBy("symbol").orderBy("hour")).alias("gap_end"))
    newest = ticks.agg(F.max("trade_time").alias("newest"))
    gaps = steps.where("gap_end is not null").union(across).join(F.broadcast(newest))  # a single row
    length = (F.unix_micros(F.coalesce("gap_end", "newest")) - F.unix_micros("gap_start")) / F.lit(60e6)
    return gaps.select("symbol", "gap_start", "gap_end", length.alias("gap_minutes")).where(F.col("gap_minutes") > minutes)


def price_bars(ticks: DataFrame, length: str = "1 hour") -> DataFrame:
    """Open, high, low and close price per symbol and bar of ``length``, one tick counting per trade time."""
    once = latest_per_key(ticks, price_type="double")
    bars = once.groupBy("symbol", F.window("trade_time", length).getField("start").alias("bar_start"))
    return bars.agg(
        F.min_by("price", "trade_time").alias("open"), F.max("price").alias("high"), F.min("price").alias("low"),
        F.max_by("price", "trade_time").alias("close"), F.count("*").alias("ticks"),
    )


def correlated_symbols(bars: DataFrame, min_hours: int = 24) -> DataFrame:
    """``(symbol_a, symbol_b, hours, correlation)`` of the log returns of every pair of symbols, from their price bars.

    A symbol without a bar keeps its last close.  ``hours`` are the bars in which both have a return; pairs
    with fewer than ``min_hours`` are left out.  The correlation is NULL if either's returns are all equal.
    """
    closes = bars.where("close > 0").select("symbol", "bar_start", "close")
    # one row for each bar time and one for each symbol, so their product is as small as the filled bars
    starts = closes.select("bar_start").distinct()
    firsts = closes.groupBy("symbol").agg(F.min("bar_start").alias("first"))
    filled = firsts.join(starts, F.col("bar_start") >= F.col("first")).join(closes, ["symbol", "bar_start"], "left")
    in_order = Window.partitionBy("symbol").orderBy("bar_start")
    priced = filled.select("symbol", "bar_start", F.last("close", ignorenulls=True).over(in_order).alias("price"))
    returns = priced.select("symbol", "bar_start", F.log(F.col("price") / F.lag("price").over(in_order)).alias("r")).where("r is not null")
    a = returns.select(F.col("symbol").alias("symbol_a"), "bar_start", F.col("r").alias("x"))
    b = returns.select(F.col("symbol").alias("symbol_b"), "bar_start", F.col("r").alias("y"))
    pairs = a.join(b, "bar_start").where("symbol_a < symbol_b").groupBy("symbol_a", "symbol_b").agg(
        F.count("*").alias("hours"), F.covar_pop("x", "y").alias("xy"), F.stddev_pop("x").alias("sx"), F.stddev_pop("y").alias("sy"),
        ((F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))).alias("moves"))
    correlation = F.when(F.col("moves"), F.round(F.try_divide("xy", F.col("sx") * F.col("sy")), 6))
    return pairs.where(F.col("hours") >= min_hours).select("symbol_a", "symbol_b", "hours", correlation.alias("correlation"))


def price_spans(minutes: int) -> Column:
    """The number of the stretch of ``minutes``, counted from the epoch, that ``trade_time`` lies in."""
    return F.floor(F.unix_micros("trade_time") / F.lit(minutes * 60_000_000))


def price_moves(ticks: DataFrame, minutes: int = 60, spans: DataFrame | None = None) -> DataFrame:
    """Ticks with ``rise`` above the lowest and ``fall`` below the highest price of the last ``minutes``.

    Only ticks with a price above 0 count.  ``spans`` (symbol, span) limits the result to ticks of those spans.

    The minutes before a tick cover the beginning of its own span and the end of the one before.  Each is a
    running minimum, from the front and from the back, so the work doesn't grow with the ticks per hour squared.
    """
    length = minutes * 60_000_000
    own = ticks.where("price > 0").select("partition", "offset", "symbol", "trade_time", "price", F.unix_micros("trade_time").alias("at"), price_spans(minutes).alias("span"), F.lit(True).alias("own"))
    # a tick of the span before counts until its time plus the length
    before = own.withColumns({"at": F.col("at") + length, "span": F.col("span") + 1, "own": F.lit(False)})
    both = own.union(before)
    if spans is not None:
        both = both.join(spans, ["symbol", "span"], "left_semi")
    group = Window.partitionBy("symbol", "span")
    so_far = group.orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    still = group.orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    mine, earlier = F.when(F.col("own"), F.col("price")), F.when(~F.col("own"), F.col("price"))
    ranged = both.select("*", F.min(mine).over(so_far).alias("low"), F.max(mine).over(so_far).alias("high"), F.min(earlier).over(still).alias("low_before"), F.max(earlier).over(still).alias("high_before"))
    rise = F.col("price") / F.least("low", "low_before") - 1
    fall = 1 - F.col("price") / F.greatest("high", "high_before")
    return ranged.where("own").select("partition", "offset", "symbol", "trade_time", "price", rise.alias("rise"), fall.alias("fall"))


def newest_prices(watched: DataFrame, ticks: DataFrame, quotes: DataFrame) -> DataFrame:
    """``(symbol, exchange, price, price_at, source)`` of every watched symbol: its newest tick or quote, ticks first at equal times.

    ``quotes`` has symbol, fetched_at, fetch_id and value.  Symbols without a price keep their row.
    """
    none = F.lit(None).cast("timestamp")
    of_tick = F.struct(F.col("trade_time").alias("at"), F.lit("tick").alias("source"), F.col("arrival").alias("arrival"), F.col("partition").cast("long").alias("part"), F.col("offset").alias("id"), "price")
    of_quote = F.struct(F.col("fetched_at").alias("at"), F.lit("quote").alias("source"), none.alias("arrival"), F.lit(0).cast("long").alias("part"), F.col("fetch_id").alias("id"), F.col("value").alias("price"))
    # "tick" sorts after "quote", so the greatest row is the wanted one
    known = ticks.select("symbol", of_tick.alias("p")).union(quotes.select("symbol", of_quote.alias("p"))).groupBy("symbol").agg(F.max("p").alias("p"))
    return watched.join(known, "symbol", "left").select("symbol", "exchange", "p.price", F.col("p.at").alias("price_at"), "p.source")


def price_quantiles(ticks: DataFrame, every: str = "1 hour", accuracy: int = 10_000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentile price per symbol per window.

    Rank error is at most n / ``accuracy`` of the group's size n.
    """
    q = F.percentile_approx("price", [0.05, 0.5, 0.95], accuracy)
    grouped = ticks.groupBy("symbol", F.window("trade_time", every).getField("start").alias("hour_start")).agg(
        q.alias("q")
    )
    return grouped.select(
        "symbol", "hour_start",
        F.col("q")[0].alias("p05"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p95"),
    )


def encode_messages(ticks: DataFrame) -> DataFrame:
    """``(partition, offset, value)``: ticks re-encoded with all six fields.

    Ticks without a trace id get one derived from symbol and time, a null
    parent span and ``is_sampled`` true; others pass their trace fields through.
    """
    ms = to_epoch_millis("trade_time")
    has_trace = F.col("trace_id").isNotNull()
    value = encode_tick(
        "symbol", ms, plain_text("price"),
        F.when(has_trace, F.col("trace_id")).otherwise(trace_id_for("symbol", ms)),
        F.when(has_trace, F.col("parent_span_id")),
        F.when(has_trace, F.col("is_sampled")).otherwise(F.lit(True)),
    )
    return ticks.select("partition", "offset", value.alias("value"))


def events_as_ticks(events: DataFrame, truncate_to: str | None = None) -> DataFrame:
    """Stand-in ticks from an events table: symbol ``event_type``, time ``ts`` (UTC), price ``value``.

    Prices are rounded to cents, halves away from zero; ``truncate_to`` cuts
    times (e.g. to the hour) so that keys collide.
    """
    e = events.where(F.col("event_type").isNotNull() & F.col("ts").isNotNull() & F.col("value").isNotNull())
    ts = F.col("ts").cast("timestamp")
    if truncate_to:
        ts = F.date_trunc(truncate_to, ts)
    price = F.round(F.col("value").cast("double"), 2)
    return e.select("event_id", F.col("event_type").alias("symbol"), ts.alias("trade_time"), price.alias("price"))
