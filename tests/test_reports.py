"""Bars, keyword pairs, campaigns, word index, distinctive words, crawl frontier, listing registry and quote service."""

from __future__ import annotations

import datetime as dt

import pytest
from siftwork.operators import text as text_ops
from siftwork.operators import ticks as tick_ops
from siftwork.plans import  text

from conftest import assert_same_bag, rows_of

T0 = dt.datetime(2026, 3, 2, 9)


def test_bars_use_the_last_arrival_of_each_trade_time(spark):
    at = lambda s: T0 + dt.timedelta(seconds=s)
    rows = [("A", at(0), 5.0, at(0), 0, 0), ("A", at(0), 6.0, at(9), 0, 1), ("A", at(60), 9.0, at(10), 0, 2), ("A", at(30), 1.0, at(11), 0, 3), ("A", at(3600), 2.0, at(12), 0, 4)]
    frame = spark.createDataFrame(rows, "symbol string, trade_time timestamp, price double, arrival timestamp, partition int, offset long")
    assert sorted(rows_of(tick_ops.price_bars(frame))) == [("A", at(0), 6.0, 9.0, 1.0, 9.0, 3), ("A", at(3600), 2.0, 2.0, 2.0, 2.0, 1)]


def test_word_index_and_distinctive_words(spark):
    lines = spark.createDataFrame([("f", 2, "Cat, cat dog"), ("f", 1, "cat"), ("g", 1, None)], "path string, line_no long, text string")
    assert sorted(rows_of(text_ops.word_index(lines))) == [("cat", "f", 3, (1, 2)), ("dog", "f", 1, (2,))]
    docs = spark.createDataFrame([(1, "en", "a b b"), (2, "en", "a"), (3, None, "b"), (4, "en", "..."), (5, "en", None)], "doc_id long, lang string, text string")
    assert sorted(rows_of(text_ops.distinctive_words(docs))) == [
        (1, "a", 2, 1, 0.0), (1, "b", 1, 2, pytest.approx(1.386294)), (2, "a", 1, 1, 0.0), (3, "b", 1, 1, 0.0)]


def before_exchange(frame, capsys) -> list[str]:
    """The plan's steps between each table and the first exchange of its rows."""
    frame.explain()
    steps, kept = [], []
    for line in capsys.readouterr().out.splitlines():
        steps = [] if " Exchange " in line else steps + [line]
        kept += steps if "Scan" in line else []
    assert kept
    return kept


def test_words_are_counted_after_they_are_dealt_out(spark, capsys):
    lines = spark.createDataFrame([("f", 1, "cat dog")], "path string, line_no long, text string")
    assert not [s for s in before_exchange(text_ops.word_index(lines), capsys) if "Aggregate" in s]


def test_texts_move_instead_of_their_words(spark, capsys):
    docs = spark.createDataFrame([(1, "en", "cat dog")], "doc_id long, lang string, text string")
    assert not [s for s in before_exchange(text_ops.distinctive_words(docs), capsys) if "Aggregate" in s or "Generate" in s]


@pytest.mark.parametrize("share", [1, 5, 100])
def test_distinctive_words_may_be_common_or_rare(spark, medium_dir, duck_medium, monkeypatch, share):
    monkeypatch.setattr(text_ops, "COMMON_SHARE", share)
    assert_same_bag(text.distinctive_words(spark, medium_dir), duck_medium.sql(text.DISTINCTIVE_WORDS_SQL))


def _listing(number, price):  # made up for the test
    return f'<li data-pid="{number}"><p><a href="/d/{number}">T{price}</a><span class="result-meta"><span class="result-price">{price}</span></span></p></li>'
