"""Jobs that are stopped midway and started again: the tick store, publishing, the tick feed and the crawl."""

from __future__ import annotations

import datetime
import os

import pytest

from siftwork.operators import ticks as tick_ops
from siftwork.plans import web as web_jobs

from conftest import rows_of

DAY = datetime.datetime(2026, 3, 2)
TICKS = "symbol string, trade_time timestamp, price double, arrival timestamp, partition int, offset long"


def files(location, day):
    return sorted(f for f in os.listdir(f"{location}/trade_date={day}") if f.endswith(".parquet"))


LINK = '<a href="%s">x</a>'


def test_crawl_of_stored_pages(spark, small_dir):
    rows = rows_of(web_jobs.site_crawl(spark, small_dir))
    assert len({r[0] for r in rows}) == len(rows) and {0} <= {r[1] for r in rows}
    assert all(r[2] <= 3 and (r[3] is None or r[2] > 0) for r in rows)
