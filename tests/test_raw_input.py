"""Raw input at its edges: text that is almost JSON, wrong JSON types, unclosed HTML, folder tables, gaps in time."""

from __future__ import annotations

import datetime as dt

import pytest

from siftwork.operators import html, ticks
from siftwork.operators import text as text_ops
from siftwork.plans import ticks as tick_jobs
from siftwork.sources.pages import fetch_pages


def _messages(spark, bodies):
    t = dt.datetime(2026, 3, 2)
    return spark.createDataFrame([("t", 0, i, t, bytearray(b.encode())) for i, b in enumerate(bodies)], "topic string, partition int, offset long, timestamp timestamp, value binary")


def test_tick_fields_need_their_json_type(spark):
    body = '{{"symbol":{},"last_time":{},"price":{}}}'
    bodies = [body.format(*f) for f in [('"A"', 1000, '"1.5"'), ("5", 1000, 1), ('{"x":1}', 1000, 1), ('"A"', '"2000"', 12345678.5), ('"A"', 3000, "true"), ('"A"', 3000, '"1,234"'), ("null", 1, 1)]]
    got = ticks.decode_messages(_messages(spark, bodies)).orderBy("offset").collect()
    assert [r["reason"] for r in got] == [None, "bad_value", "bad_value", None, "bad_value", "bad_value", "missing_field"]
    valid = ticks.tick_records(_messages(spark, bodies))
    again = ticks.encode_messages(valid)
    assert not any("E7" in r["value"] for r in again.collect())
    back = ticks.decode_messages(again.selectExpr("'t' topic", "partition", "offset", "timestamp'2026-03-02' timestamp", "cast(value as binary) value"))
    assert sorted(r["price"] for r in back.collect()) == [1.5, 12345678.5]


def test_end_tags_close_what_is_open_inside():
    assert [r[2] for r in html.listings('<li data-pid="1"><p><a>A</a></li></ul><p><a>B</a></p>')] == ["A"]
    assert [r[1] for r in html.listings('<ul><li data-pid="1234567890123456789"><p><a>A</a></p></ul>')] == [1234567890123456789]
    assert html.quote_price('<span class="pr"/><span>7</span></span>') == "7"
    assert html.links('<a href="x"><div>in</a>out</div>')[-1][2] == "in"


def test_stop_words_lose_all_white_space(spark):
    words = spark.createDataFrame([("the",), ("cat",)], "word string")
    stops = spark.createDataFrame([("\tThe\n",), (None,)], "word string")
    assert [r["word"] for r in text_ops.remove_stopwords_table(words, stops).collect()] == ["cat"]


def test_gaps_between_ticks(spark):
    at = lambda minutes: dt.datetime(2026, 3, 2, 9) + dt.timedelta(minutes=minutes)
    rows = [("A", at(0)), ("A", at(60)), ("A", at(121)), ("A", at(121)), ("B", at(0)), ("B", at(30)), ("C", at(125))]
    got = ticks.tick_gaps(spark.createDataFrame(rows, "symbol string, trade_time timestamp"), 60).collect()
    assert sorted((r["symbol"], r["gap_start"], r["gap_end"], r["gap_minutes"]) for r in got) == [("A", at(60), at(121), 61.0), ("B", at(30), None, 95.0)]


def test_quote_spread_is_the_difference_of_both_means(spark, small_dir):
    rows = tick_jobs.quote_tick_spread(spark, small_dir).collect()
    assert rows and all(r["spread"] == pytest.approx(r["quote_average"] - r["tick_average"]) for r in rows)


def test_one_host_is_fetched_by_several_tasks(spark):
    urls = spark.createDataFrame([(f"http://one.example/{i}",) for i in range(40)], "url string")
    got = fetch_pages(urls, fetcher=lambda url, agent, timeout: (200, url), partitions=8)
    assert sorted(r["html"] for r in got.collect()) == sorted(r["url"] for r in urls.collect())
    sizes = got.selectExpr("spark_partition_id() p").distinct().count()
    assert sizes > 1
