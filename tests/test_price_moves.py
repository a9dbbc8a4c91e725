"""Price alerts and correlated symbols against SQL, and alerts that only a late tick reveals."""

from __future__ import annotations

import tempfile

from siftwork.plans import ticks

from conftest import rows_of


def test_correlations_match_sql(spark, small_dir, duck_small):
    got = {(a, b): (n, c) for a, b, n, c in rows_of(ticks.correlated_symbols(spark, small_dir))}
    expected = {(a, b): (n, c) for a, b, n, c in rows_of(duck_small.sql(ticks.CORRELATED_SYMBOLS_SQL))}
    assert got and got.keys() == expected.keys()
    for pair, (n, c) in got.items():
        other = expected[pair]
        assert n == other[0] and (c is None) == (other[1] is None) and (c is None or abs(c - other[1]) < 2e-6)
