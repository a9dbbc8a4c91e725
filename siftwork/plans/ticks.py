"""Tick jobs over an export of the market-ticks message topic.

``tick_messages`` holds ``topic, partition, offset, timestamp, value``; a
message is one (topic, partition, offset) and rows repeating one are copies.
Each ``name(spark, data_dir)`` function returns the result DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.web import plain_decimal
from ..operators import ticks as ops
from ..session import run_folder
from ..tables import read_table
from .web import quote_average_price, quote_prices


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tick_messages")


def tick_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed valid ticks, one per message, with their position in the topic."""
    return ops.tick_records(messages(spark, data_dir))


def tick_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that are not valid ticks, with the first reason that applies."""
    return ops.tick_rejections(messages(spark, data_dir))


def tick_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the rejected messages to a quarantine table and returns the stored table."""
    path = f"{run_folder(spark, 'tick-quarantine')}/quarantine"
    tick_rejections(spark, data_dir).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def average_price(spark: SparkSession, data_dir: str, every: str = "5 seconds") -> DataFrame:
    """Mean price per symbol per tumbling event-time window."""
    return ops.window_average(tick_records(spark, data_dir), every)


def average_price_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return average_price(spark, data_dir, "1 hour")


def average_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5-second averages as JSON average messages."""
    return ops.average_messages(average_price(spark, data_dir))


def average_price_by_arrival(spark: SparkSession, data_dir: str, every: str = "5 seconds") -> DataFrame:
    """Mean price per symbol per arrival batch (message timestamp), as a micro-batch job groups them."""
    return ops.window_average(tick_records(spark, data_dir), every, time_col="arrival", prefix="batch")


def latest_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """One price per (symbol, trade_time): the last arrival wins, as in a keyed store."""
    return ops.latest_per_key(ops.valid_ticks(ops.decode_messages(messages(spark, data_dir))))


def deduplicated_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ticks with re-sent copies of a body removed, the first arrival kept."""
    return ops.deduplicated_ticks(messages(spark, data_dir))


def late_ticks(spark: SparkSession, data_dir: str, delay_seconds: float = 10.0) -> DataFrame:
    """Ticks arriving more than ``delay_seconds`` behind the newest trade time already seen.

    The report reads the ticks twice, so their few columns are written out once instead of decoding the topic again.
    """
    path = f"{run_folder(spark, 'late-ticks')}/ticks"
    tick_records(spark, data_dir).select("partition", "offset", "arrival", "symbol", "trade_time").write.parquet(path)
    return ops.late_ticks(spark.read.parquet(path), delay_seconds)


def tick_gaps(spark: SparkSession, data_dir: str, minutes: float = 60.0) -> DataFrame:
    """Stretches of more than ``minutes`` without a valid tick, per symbol."""
    return ops.tick_gaps(ops.valid_ticks(ops.decode_messages(messages(spark, data_dir))), minutes)


def watch_list_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest known price of every actively watched symbol, and how many minutes it is older than the newest of all."""
    quotes = quote_prices(spark, data_dir).withColumn("value", plain_decimal("price")).where("value is not null")
    known = ops.valid_ticks(ops.decode_messages(messages(spark, data_dir)))
    path = f"{run_folder(spark, 'watch-list')}/prices"
    ops.newest_prices(read_table(spark, data_dir, "watch_list").where("active"), known, quotes).write.parquet(path)
    prices = spark.read.parquet(path)
    newest = prices.agg(F.max("price_at").alias("newest"))
    age = (F.unix_micros("newest") - F.unix_micros("price_at")) / F.lit(60e6)
    return prices.join(F.broadcast(newest)).select("symbol", "exchange", "price", "price_at", "source", age.alias("age_minutes"))  # a single row


def price_bars(spark: SparkSession, data_dir: str, length: str = "1 hour") -> DataFrame:
    """Open, high, low and close price per symbol and hour, for charts and back-tests."""
    return ops.price_bars(ops.valid_ticks(ops.decode_messages(messages(spark, data_dir))), length)


def correlated_symbols(spark: SparkSession, data_dir: str, min_hours: int = 24) -> DataFrame:
    """Which symbols' prices move together: the correlation of hourly returns for every pair of symbols."""
    return ops.correlated_symbols(price_bars(spark, data_dir), min_hours)


def quote_tick_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol and hour, how much more the quote pages show than the topic's ticks, on average."""
    quoted = quote_average_price(spark, data_dir).select("symbol", F.col("window_start").alias("hour_start"), F.col("average").alias("quote_average"))
    traded = average_price_hourly(spark, data_dir).select("symbol", F.col("window_start").alias("hour_start"), F.col("average").alias("tick_average"))
    return quoted.join(traded, ["symbol", "hour_start"]).withColumn("spread", F.col("quote_average") - F.col("tick_average"))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 5th, 50th and 95th percentile price per symbol per hour."""
    return ops.price_quantiles(tick_records(spark, data_dir))


def tick_message_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ticks encoded as six-field tick messages, missing trace context filled."""
    return ops.encode_messages(tick_records(spark, data_dir))


def event_average_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """5-second mean price per symbol over stand-in ticks from the ``events`` table."""
    return ops.window_average(ops.events_as_ticks(read_table(spark, data_dir, "events")))


def event_latest_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last-write-wins per key over ``events`` ticks cut to the hour; write order is ``event_id``."""
    ticks = ops.events_as_ticks(read_table(spark, data_dir, "events"), truncate_to="hour")
    return ops.latest_per_key(ticks, order_cols=("event_id",))


# --- reference SQL (DuckDB, tables as views under their names) ----------------------------------

_DECIMAL = "'[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?'"

_DECODED = f"""
SELECT partition, "offset", arrival, body, j,
  CASE WHEN json_type(j, '$.symbol') = 'VARCHAR' THEN json_extract_string(j, '$.symbol') END AS symbol,
  CASE WHEN json_type(j, '$.last_time') IN ('BIGINT', 'UBIGINT') THEN make_timestamp(CAST(json_extract_string(j, '$.last_time') AS BIGINT) * 1000)
       WHEN json_type(j, '$.last_time') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.last_time'), '[0-9]+')
       THEN make_timestamp(CAST(json_extract_string(j, '$.last_time') AS BIGINT) * 1000) END AS trade_time,
  CASE WHEN json_type(j, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(j, '$.price') AS DOUBLE)
       WHEN json_type(j, '$.price') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.price'), {_DECIMAL})
       THEN CAST(json_extract_string(j, '$.price') AS DOUBLE) END AS price,
  json_extract_string(j, '$.trace_id') AS trace_id,
  json_extract_string(j, '$.parent_span_id') AS parent_span_id,
  CAST(json_extract(j, '$.is_sampled') AS BOOLEAN) AS is_sampled
FROM (
  SELECT partition, "offset", timestamp AS arrival, body,
    CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN CAST(body AS JSON) END END AS j
  FROM (SELECT DISTINCT topic, partition, "offset", timestamp, TRY(decode(value)) AS body FROM tick_messages)
)
"""

TICK_RECORDS_SQL = f"""
SELECT partition, "offset", arrival, symbol, trade_time, price, trace_id, parent_span_id, is_sampled
FROM ({_DECODED}) WHERE symbol IS NOT NULL AND trade_time IS NOT NULL AND price IS NOT NULL
"""

TICK_QUARANTINE_SQL = f"""
SELECT partition, "offset", arrival, CASE
  WHEN body IS NULL THEN 'bad_encoding'
  WHEN j IS NULL THEN 'not_json'
  WHEN coalesce(json_type(j, '$.symbol'), 'NULL') = 'NULL' OR coalesce(json_type(j, '$.last_time'), 'NULL') = 'NULL'
    OR coalesce(json_type(j, '$.price'), 'NULL') = 'NULL' THEN 'missing_field'
  ELSE 'bad_value' END AS reason
FROM ({_DECODED}) WHERE symbol IS NULL OR trade_time IS NULL OR price IS NULL
"""


def _window_sql(time_col: str, micros: int, prefix: str = "window") -> str:
    start = f"make_timestamp((epoch_us({time_col}) // {micros}) * {micros})"
    return f"""
SELECT {start} AS {prefix}_start, {start} + INTERVAL ({micros} // 1000000) SECOND AS {prefix}_end, symbol, avg(price) AS average
FROM ({TICK_RECORDS_SQL}) GROUP BY ALL
"""


AVERAGE_PRICE_SQL = _window_sql("trade_time", 5_000_000)
AVERAGE_PRICE_HOURLY_SQL = _window_sql("trade_time", 3_600_000_000)
AVERAGE_PRICE_BY_ARRIVAL_SQL = _window_sql("arrival", 5_000_000, prefix="batch")

LATEST_TICKS_SQL = f"""
SELECT symbol, trade_time, CAST(arg_max(price, (arrival, partition, "offset")) AS FLOAT) AS price
FROM ({TICK_RECORDS_SQL}) GROUP BY symbol, trade_time
"""

PRICE_BARS_SQL = f"""
SELECT symbol, make_timestamp((epoch_us(trade_time) // 3600000000) * 3600000000) AS bar_start,
  arg_min(price, trade_time) AS open, max(price) AS high, min(price) AS low, arg_max(price, trade_time) AS close, count(*) AS ticks
FROM (
  SELECT symbol, trade_time, arg_max(price, (arrival, partition, "offset")) AS price FROM ({TICK_RECORDS_SQL}) GROUP BY ALL
) GROUP BY ALL
"""

CORRELATED_SYMBOLS_SQL = f"""
WITH bars AS (SELECT symbol, bar_start, close FROM ({PRICE_BARS_SQL}) WHERE close > 0),
priced AS (
  SELECT f.symbol, h.bar_start, last_value(close IGNORE NULLS) OVER (PARTITION BY f.symbol ORDER BY h.bar_start) AS price
  FROM (SELECT symbol, min(bar_start) AS first FROM bars GROUP BY symbol) f
  JOIN (SELECT DISTINCT bar_start FROM bars) h ON h.bar_start >= f.first
  LEFT JOIN bars b ON b.symbol = f.symbol AND b.bar_start = h.bar_start
),
returns AS (SELECT symbol, bar_start, ln(price / lag(price) OVER (PARTITION BY symbol ORDER BY bar_start)) AS r FROM priced)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS hours,
  CASE WHEN min(a.r) < max(a.r) AND min(b.r) < max(b.r) THEN round(covar_pop(a.r, b.r) / (stddev_pop(a.r) * stddev_pop(b.r)), 6) END AS correlation
FROM returns a JOIN returns b ON a.bar_start = b.bar_start AND a.symbol < b.symbol
WHERE a.r IS NOT NULL AND b.r IS NOT NULL
GROUP BY ALL HAVING count(*) >= 24
"""

PRICE_ALERTS_SQL = f"""
SELECT partition, "offset", symbol, trade_time, price, price / low - 1 AS rise, 1 - price / high AS fall
FROM (
  SELECT *, min(price) OVER hour AS low, max(price) OVER hour AS high FROM ({TICK_RECORDS_SQL}) WHERE price > 0
  WINDOW hour AS (PARTITION BY symbol ORDER BY trade_time RANGE BETWEEN INTERVAL 60 MINUTE PRECEDING AND CURRENT ROW)
) WHERE round(price / low - 1, 6) > 0.02 OR round(1 - price / high, 6) > 0.02
"""

DEDUPLICATED_TICKS_SQL = f"""
SELECT partition, "offset", arrival, symbol, trade_time, price FROM (
  SELECT *, row_number() OVER (PARTITION BY body ORDER BY arrival, partition, "offset") AS rn
  FROM ({_DECODED}) WHERE symbol IS NOT NULL AND trade_time IS NOT NULL AND price IS NOT NULL
) WHERE rn = 1
"""

LATE_TICKS_SQL = f"""
SELECT partition, "offset", symbol, trade_time, arrival,
  (epoch_us(newest) - epoch_us(trade_time)) / 1e6 AS behind_seconds
FROM (
  SELECT *, max(trade_time) OVER (ORDER BY arrival, partition, "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
  FROM ({TICK_RECORDS_SQL})
) WHERE trade_time < newest - INTERVAL 10 SECOND
"""

_EVENT_TICKS = """
SELECT event_id, event_type AS symbol, CAST(ts AS TIMESTAMP) AS trade_time,
  CAST(round(CAST(CAST(value AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS price
FROM events WHERE event_type IS NOT NULL AND ts IS NOT NULL AND value IS NOT NULL
"""

EVENT_AVERAGE_PRICE_SQL = f"""
SELECT make_timestamp((epoch_us(trade_time) // 5000000) * 5000000) AS window_start,
  make_timestamp((epoch_us(trade_time) // 5000000) * 5000000) + INTERVAL 5 SECOND AS window_end,
  symbol, avg(price) AS average
FROM ({_EVENT_TICKS}) GROUP BY ALL
"""

EVENT_LATEST_TICKS_SQL = f"""
SELECT symbol, date_trunc('hour', trade_time) AS trade_time, CAST(max(struct_pack(e := event_id, p := price)).p AS FLOAT) AS price
FROM ({_EVENT_TICKS}) GROUP BY 1, 2
"""
