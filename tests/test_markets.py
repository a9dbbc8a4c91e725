"""Auctions, bargains, watched prices and phrases against plain loops over the same rows."""

from __future__ import annotations

import collections
import datetime as dt
import statistics

import pytest
from siftwork.operators import text as text_ops
from siftwork.plans import text, ticks, web

from conftest import rows_of


def auction(ad_rows, budget_rows, places=3):
    current, funds, best = {}, {}, {}
    for line, ad, campaign, bid, words in sorted(ad_rows):
        if None not in (ad, campaign, bid, words):
            current[ad] = (campaign, bid, words)
    for line, campaign, budget in sorted(budget_rows):
        if None not in (campaign, budget):
            funds[campaign] = budget
    for ad, (campaign, bid, words) in current.items():
        for word in set(words) if 0 < bid <= funds.get(campaign, -1) else ():
            best[word, campaign] = min(best.get((word, campaign), (0, "")), (-bid, ad))
    entries = collections.defaultdict(list)
    for (word, campaign), (low, ad) in best.items():
        entries[word].append((low, ad, campaign))
    out = []
    for word, own in entries.items():
        own.sort()
        out += [(word, i + 1, ad, c, -low, -own[i + 1][0] if i + 1 < len(own) else None) for i, (low, ad, c) in enumerate(own[:places])]
    return sorted(out)


def test_underpriced_listings(spark, small_dir):
    rents = {r[0]: (r[1], float(r[2][1:])) for r in rows_of(web.latest_listings(spark, small_dir).select("listing_id", "hood", "price"))
             if r[1] and r[2] and r[2][0] == "$" and r[2][1:].isascii() and r[2][1:].isdigit() and float(r[2][1:]) > 0}
    hoods = collections.defaultdict(list)
    for hood, rent in rents.values():
        hoods[hood].append(rent)
    expected = {i: statistics.median(hoods[h]) for i, (h, rent) in rents.items() if round(1 - rent / statistics.median(hoods[h]), 6) >= 0.3}
    assert {r[0]: r[5] for r in rows_of(web.underpriced_listings(spark, small_dir))} == expected


def test_watched_prices(spark, small_dir):
    known = {}
    for symbol, at, arrival, part, offset, price in rows_of(ticks.tick_records(spark, small_dir).select("symbol", "trade_time", "arrival", "partition", "offset", "price")):
        known.setdefault(symbol, []).append((at, 1, arrival, part, offset, price))
    for symbol, at, fetch, price in rows_of(web.quote_prices(spark, small_dir).select("symbol", "fetched_at", "fetch_id", "price")):
        try:
            known.setdefault(symbol, []).append((at, 0, dt.datetime.min, 0, fetch, float(price)))
        except ValueError:
            pass
    watched = rows_of(ticks.read_table(spark, small_dir, "watch_list").where("active").select("symbol", "exchange"))
    best = {s: max(known[s]) for s, _ in watched if s in known and known[s]}
    newest = max(b[0] for b in best.values())
    got = {r[0]: r[1:] for r in rows_of(ticks.watch_list_prices(spark, small_dir))}
    assert len(got) == len(watched)
    for symbol, exchange in watched:
        b = best.get(symbol)
        want = (exchange, b[5], b[0], "tick" if b[1] else "quote", pytest.approx((newest - b[0]).total_seconds() / 60)) if b else (exchange, None, None, None, None)
        assert got[symbol] == want


def test_phrases_cross_lines_but_not_files(spark, small_dir):
    lines = {r[0]: r[1:] for r in rows_of(text.corpus(spark, small_dir).select("line_id", "path", "line_no"))}
    files = collections.defaultdict(list)
    for line, position, word in rows_of(text.normalized_words(spark, small_dir).select("line_id", "position", "word")):
        files[lines[line][0]].append((lines[line][1], line, position, word))
    pairs = collections.Counter()
    for own in files.values():
        own = [w[3] for w in sorted(own)]
        pairs.update(zip(own, own[1:]))
    counted = text_ops.neighbour_pairs(text.corpus(spark, small_dir), block_lines=7).groupBy("first_word", "second_word").count()
    assert {r[:2]: r[2] for r in rows_of(counted)} == dict(pairs)
    total, starts, stops = sum(pairs.values()), collections.Counter(), collections.Counter()
    for (a, b), n in pairs.items():
        starts[a] += n
        stops[b] += n
    got = {r[:2]: r[2:] for r in rows_of(text.common_phrases(spark, small_dir))}
    assert got == {(a, b): (n, pytest.approx(n * total / starts[a] / stops[b])) for (a, b), n in pairs.items() if n > 5}
