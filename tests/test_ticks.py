"""Tick jobs: hand-made messages with known answers, laws, and the reference SQL."""

from __future__ import annotations

import datetime
import json

import pytest
from pyspark.sql import functions as F

from siftwork.operators import ticks as ops
from siftwork.plans import ticks as jobs

from conftest import assert_same_bag, rows_of

BODIES = [
    {"symbol": "AAA", "last_time": 1704067200000, "price": "10.00", "trace_id": "00000000000000a1",
     "parent_span_id": None, "is_sampled": True},
    {"symbol": "BBB", "last_time": 1704067201000, "price": 7},
    {"symbol": "BBB", "last_time": 1704067202000, "price": "n/a"},
    {"symbol": "AAA", "last_time": 1704067204999, "price": "20.00"},
    {"symbol": "AAA", "last_time": 1704067205000, "price": "30.00"},
    {"symbol": "AAA", "last_time": 1704067205000, "price": "32.00"},
]
T0 = datetime.datetime(2024, 1, 1)


@pytest.fixture()
def topic(spark):
    rows = [("market-ticks", 0, i, T0 + datetime.timedelta(seconds=i), bytearray(json.dumps(b).encode()))
            for i, b in enumerate(BODIES)]
    rows.append(("market-ticks", 1, 0, T0, bytearray(b'{"symbol": "\xc3(", "last_time": ')))
    rows.append(("market-ticks", 1, 1, T0, bytearray(b'{"symbol": "CCC", "last_ti')))
    rows.append(("market-ticks", 1, 2, T0, bytearray(b'{"symbol": "CCC", "last_time": "12,5", "price": "1"}')))
    rows.append(rows[0])
    return spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp, value binary")


def test_average_price(topic):
    got = rows_of(ops.window_average(ops.tick_records(topic)))
    assert sorted((w.second, s, a) for w, _, s, a in got) == [(0, "AAA", 15.0), (0, "BBB", 7.0), (5, "AAA", 31.0)]


def test_latest_and_reasons(topic):
    latest = {(s, t.second): p for s, t, p in rows_of(ops.latest_per_key(ops.tick_records(topic)))}
    assert len(latest) == 4 and latest[("AAA", 5)] == 32.0
    reasons = {(p, o): r for p, o, _, r in rows_of(ops.tick_rejections(topic))}
    assert reasons == {(0, 2): "bad_value", (1, 0): "bad_encoding", (1, 1): "not_json", (1, 2): "bad_value"}


def test_encode_round_trip(spark, topic):
    recs = ops.tick_records(topic)
    encoded = ops.encode_messages(recs)
    again = spark.createDataFrame(
        [("market-ticks", p, o, T0, bytearray(v.encode())) for p, o, v in rows_of(encoded)],
        "topic string, partition int, offset long, timestamp timestamp, value binary")
    assert_same_bag(ops.tick_records(again).select("partition", "offset", "symbol", "trade_time", "price"),
                    recs.select("partition", "offset", "symbol", "trade_time", "price"))
    for _, _, v in rows_of(encoded):
        msg = json.loads(v)
        assert set(msg) == {"symbol", "last_time", "price", "trace_id", "parent_span_id", "is_sampled"}
        assert len(msg["trace_id"]) == 16


def test_quantile_bounds(spark, small_dir):
    recs = rows_of(jobs.tick_records(spark, small_dir).select("symbol", "trade_time", "price"))
    groups = {}
    for s, t, p in recs:
        groups.setdefault((s, t.replace(minute=0, second=0, microsecond=0)), []).append(p)
    got = rows_of(jobs.approx_price_quantiles(spark, small_dir))
    assert len(got) == len(groups)
    for s, h, *qs in got:
        prices = sorted(groups[(s, h)])
        n = len(prices)
        assert qs == sorted(qs)
        for q, est in zip((0.05, 0.5, 0.95), qs):
            ranks = [i + 1 for i, p in enumerate(prices) if p == est]
            assert any((q - 0.01) * n <= r <= (q + 0.01) * n + 1 for r in ranks)


def test_every_message_once(spark, small_dir):
    recs = {(p, o) for p, o, *_ in rows_of(jobs.tick_records(spark, small_dir))}
    rej = {(p, o) for p, o, *_ in rows_of(jobs.tick_rejections(spark, small_dir))}
    allm = {(p, o) for p, o in rows_of(jobs.messages(spark, small_dir).select("partition", "offset"))}
    assert not recs & rej and recs | rej == allm


REFERENCE = {
    "tick_records": (jobs.tick_records, jobs.TICK_RECORDS_SQL),
    "tick_quarantine": (jobs.tick_quarantine, jobs.TICK_QUARANTINE_SQL),
    "average_price": (jobs.average_price, jobs.AVERAGE_PRICE_SQL),
    "average_price_hourly": (jobs.average_price_hourly, jobs.AVERAGE_PRICE_HOURLY_SQL),
    "average_price_by_arrival": (jobs.average_price_by_arrival, jobs.AVERAGE_PRICE_BY_ARRIVAL_SQL),
    "latest_ticks": (jobs.latest_ticks, jobs.LATEST_TICKS_SQL),
    "deduplicated_ticks": (jobs.deduplicated_ticks, jobs.DEDUPLICATED_TICKS_SQL),
    "late_ticks": (jobs.late_ticks, jobs.LATE_TICKS_SQL),
    "event_average_price": (jobs.event_average_price, jobs.EVENT_AVERAGE_PRICE_SQL),
    "event_latest_ticks": (jobs.event_latest_ticks, jobs.EVENT_LATEST_TICKS_SQL),
}


@pytest.mark.parametrize("name", sorted(REFERENCE))
def test_matches_reference_sql(spark, medium_dir, duck_medium, name):
    job, sql = REFERENCE[name]
    assert_same_bag(job(spark, medium_dir), duck_medium.sql(sql))


def test_trace_fields_keep_their_json_types(spark):
    bodies = [
        '{"symbol": "A", "last_time": 1, "price": 2, "trace_id": 7, "parent_span_id": true, "is_sampled": "true"}',
        '{"symbol": "B", "last_time": "1", "price": " 1.5e2 ", "trace_id": "7", "parent_span_id": "p", "is_sampled": false}',
        '{"symbol": "C", "last_time": 1, "price": [3]}',
        '{"symbol": "D", "last_time": 1.5, "price": 3}',
        '{"symbol": 5, "last_time": 1, "price": 3}',
        '{"symbol": "E", "last_time": 1, "price": true}',
        '{"symbol": "F", "last_time": 1, "price": null}',
    ]
    at = datetime.datetime(2026, 3, 2)
    rows = [("t", 0, i, at, bytearray(b.encode())) for i, b in enumerate(bodies)]
    decoded = ops.decode_messages(spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp, value binary"))
    got = {r["offset"]: (r["symbol"], r["price"], r["trace_id"], r["parent_span_id"], r["is_sampled"], r["reason"]) for r in decoded.collect()}
    assert got[0] == ("A", 2.0, None, None, None, None)
    assert got[1] == ("B", 150.0, "7", "p", False, None)
    assert [got[i][-1] for i in range(2, 7)] == ["bad_value", "bad_value", "bad_value", "bad_value", "missing_field"]
