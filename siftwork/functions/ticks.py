"""Column expressions for tick messages: decoding, encoding, trace ids and epoch times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..sources.feeds import json_object
from .numbers import to_millis, to_number

# Wire schema of a tick message body.  The fields are variants, so that their JSON types can be checked.
TICK_WIRE_SCHEMA = (
    "symbol variant, last_time variant, price variant, trace_id variant, parent_span_id variant, is_sampled variant"
)

# Largest epoch-millisecond value whose microseconds still fit in a timestamp.
MAX_EPOCH_MILLIS = 9_223_372_036_854_775


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_millis_to_timestamp(ms: str | Column) -> Column:
    m = _col(ms)
    return F.when(m <= F.lit(MAX_EPOCH_MILLIS), F.timestamp_millis(m))


def to_epoch_millis(ts: str | Column) -> Column:
    """Epoch milliseconds of a timestamp, truncated."""
    return F.unix_millis(_col(ts))


def to_epoch_seconds(ts: str | Column) -> Column:
    """Fractional epoch seconds of a timestamp."""
    return F.unix_micros(_col(ts)) / F.lit(1e6)


def trace_id_for(symbol: str | Column, last_time_ms: str | Column) -> Column:
    """16 lower-case hex digits derived only from the symbol and tick time."""
    key = F.concat_ws("|", _col(symbol), _col(last_time_ms).cast("string"))
    return F.substring(F.sha2(key, 256), 1, 16)


def parse_body(value: str | Column) -> tuple[Column, Column]:
    """``(utf8, rec)``: whether the body is valid UTF-8, and its parsed wire record (a generated column)."""
    text = _col(value).cast("string")
    utf8 = F.is_valid_utf8(text)
    return utf8, json_object(F.when(utf8, text), TICK_WIRE_SCHEMA)


def field_texts(rec: str | Column) -> Column:
    """Each field of a parsed body (see ``parse_body``) as ``kind``, its JSON type, and ``text``."""
    rec = _col(rec)
    names = ("symbol", "last_time", "price", "trace_id", "parent_span_id", "is_sampled")
    both = lambda f: F.struct(F.schema_of_variant(f).alias("kind"), F.variant_get(f, "$", "string").alias("text"))
    return F.struct(*[both(rec.getField(name)).alias(name) for name in names])


def tick_fields(fields: str | Column) -> Column:
    """The typed tick in ``field_texts``, with ``missing`` set if a required field is absent or null.

    A field of the wrong JSON type or form is NULL.
    """
    fields = _col(fields)

    def typed(name: str, *kinds: str) -> Column:
        return F.when(fields[name]["kind"].isin(*kinds), fields[name]["text"])

    number = ~fields["price"]["kind"].isin("BOOLEAN") & ~fields["price"]["kind"].rlike("^(ARRAY|OBJECT)")
    last_ms = to_millis(typed("last_time", "BIGINT", "STRING"))
    return F.struct(
        (fields["symbol"]["text"].isNull() | fields["last_time"]["text"].isNull() | fields["price"]["text"].isNull()).alias("missing"),
        typed("symbol", "STRING").alias("symbol"),
        epoch_millis_to_timestamp(last_ms).alias("trade_time"),
        F.when(number, to_number(fields["price"]["text"], padded=True)).alias("price"),
        typed("trace_id", "STRING").alias("trace_id"),
        typed("parent_span_id", "STRING").alias("parent_span_id"),
        typed("is_sampled", "BOOLEAN").cast("boolean").alias("is_sampled"),
    )


def plain_text(price: str | Column) -> Column:
    """A double as decimal text without an exponent, as long as it fits 38 digits."""
    text = _col(price).cast("string")
    plain = F.regexp_replace(_col(price).cast("decimal(38,18)").cast("string"), r"(\.\d+?)0+$", "$1")
    return F.when(text.contains("E"), F.coalesce(plain, text)).otherwise(text)


def encode_tick(symbol, last_time_ms, price_text, trace_id, parent_span_id, is_sampled) -> Column:
    """JSON text of a tick message with all six keys; NULLs are written as JSON null."""
    body = F.struct(
        _col(symbol).alias("symbol"),
        _col(last_time_ms).alias("last_time"),
        _col(price_text).alias("price"),
        _col(trace_id).alias("trace_id"),
        _col(parent_span_id).alias("parent_span_id"),
        _col(is_sampled).alias("is_sampled"),
    )
    return F.to_json(body, {"ignoreNullFields": "false"})


def encode_average(symbol, average, window_end) -> Column:
    """JSON text of an average message: symbol, average and the window end in epoch seconds."""
    body = F.struct(
        _col(symbol).alias("symbol"),
        _col(average).alias("average"),
        to_epoch_seconds(window_end).alias("timestamp"),
    )
    return F.to_json(body, {"ignoreNullFields": "false"})
