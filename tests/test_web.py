"""Page jobs: hand-made pages with known answers and laws over the stored pages."""

from __future__ import annotations

import collections
import datetime
import urllib.parse

import pyarrow as pa
import pytest

from siftwork.operators import html as H
from siftwork.operators import web as ops
from siftwork.plans import web as jobs
from siftwork.sources.pages import fetch_pages

from conftest import assert_same_bag, rows_of

PAGE = """<ul>
  <li data-pid="1"><p><a href="/a/1">Bright &amp; quiet</a> <a href="#">hide</a>
    <span class="result-meta"><span class="result-price">$1200</span>
    <span class="result-hood"> (north, east)</span></span></p></li>
  <li data-pid="2"><p><a href="/a/2">Studio</a><span class="result-price">$9</span></p></li>
  <li data-pid="3"><div><p><a href="/a/3">Not a direct child</a></p></div></li>
  <li><p><a href="/a/4">No id</a></p></li>
</ul>"""


@pytest.fixture()
def pages(spark):
    t = datetime.datetime(2026, 3, 2)
    rows = [(1, "u1", t, 200, PAGE), (2, "u1", t + datetime.timedelta(hours=1), 200,
            PAGE.replace("$1200", "$1300")), (3, "u2", t, None, None), (4, "u3", t, 200, "<p>none</p>")]
    return spark.createDataFrame(rows, "page_id long, url string, fetched_at timestamp, status int, html string")


def test_report_lines(pages):
    lines = [l for p, _, l in rows_of(ops.report_lines(ops.extract_listings(pages))) if p == 1]
    assert lines == ["0 title: Bright & quiet hide, price: $1200, URL: /a/1, hood: (north, east)",
                     "1 title: Studio, price: null, URL: /a/2, hood: null"]


def batch_of_pages(n: int) -> pa.RecordBatch:
    at = datetime.datetime(2026, 3, 2)
    return pa.RecordBatch.from_pylist([{"page_id": i, "url": f"u{i}", "fetched_at": at, "html": PAGE if i % 2 else "<p>none</p>"} for i in range(n)])


@pytest.mark.parametrize("parse, fields, keep", [
    (H.listings, ops.LISTING_FIELDS, ["page_id", "fetched_at"]),
    (H.links, ops.LINK_FIELDS, ["page_id"]),
    (H.links, ops.LINK_FIELDS, ["page_id", "url", "fetched_at"]),
], ids=["listings", "links", "links with their page"])
def test_items_leave_before_the_whole_batch_is_parsed(parse, fields, keep):
    parsed = []
    n = 5 * ops.PAGES_AT_ONCE + 3
    batch = batch_of_pages(n)
    found = ops.page_items(batch.select([*keep, "html"]), lambda html: parsed.append(html) or parse(html), fields)
    first = next(found)
    assert len(parsed) == ops.PAGES_AT_ONCE
    rows = [tuple(r.values()) for part in [first, *found] for r in part.to_pylist()]
    assert len(parsed) == n
    assert rows == [(*(page[k] for k in keep), *item) for page in batch.to_pylist() for item in parse(page["html"])]


def test_latest_and_changes(pages):
    found = ops.extract_listings(pages)
    latest = {r[0]: r for r in rows_of(ops.latest_listings(found))}
    assert latest[1][1] == 2 and latest[1][4] == "$1300"
    changes = rows_of(ops.price_changes(found))
    assert [(p, pos, lid, old, new) for p, pos, lid, _, old, new in changes] == [(2, 0, 1, "$1200", "$1300")]


@pytest.mark.parametrize("html, price", [
    ('<span class="pr"><span>1,234.50</span></span>', "1234.50"),
    ('<span class="pr"><span>0</span></span>', "0"),
    ('<span class="pr"><span></span></span>', None),
    ('<span class="pr">12</span><span class="x"><span>9</span></span>', None),
    ("<p>closed</p>", None),
    ('<SPAN CLASS="pr live"><b><SPAN> 7 </SPAN></b></SPAN>', " 7 "),
    ('<span class="price"><span>5</span></span>', None),
    ('<script>"<span class=pr><span>1</span></span>"</script><span class="pr"><span>2</span></span>', "2"),
])
def test_quote_price(html, price):
    assert H.quote_price(html) == price


def test_implicit_closing():
    html = ('<ul><li data-pid="5"><p><a href="x">A</a><li data-pid="6"><p>B <a href="y">C &lt;1&gt;</a>'
            '<script>var t = "<li data-pid=9><p><a href=z>q</a>";</script></ul>')
    rows = H.listings(html)
    assert [(r[0], r[1], r[2], r[4]) for r in rows] == [(0, 5, "A", "x"), (1, 6, "C <1>", "y")]


def outline(node) -> str:
    return "".join(c if isinstance(c, str) else f"<{c.tag}>{outline(c)}</{c.tag}>" for c in node.children)


@pytest.mark.parametrize("html, tree", [
    ("<b>1<p>2</b>3</p>", "<b>1</b><p><b>2</b>3</p>"),
    ("<p>1<b>2<i>3</b>4</i>5</p>", "<p>1<b>2<i>3</i></b><i>4</i>5</p>"),
    ("<table><b><tr><td>aaa</td></tr>bbb</table>ccc", "<b></b><b>bbb</b><table><tbody><tr><td>aaa</td></tr></tbody></table><b>ccc</b>"),
    ("<table><td>1<td>2<tr><td>3</table>", "<table><tbody><tr><td>1</td><td>2</td></tr><tr><td>3</td></tr></tbody></table>"),
    ("<a>1<table><a>2</a></table>3", "<a>1<a>2</a><table></table></a>3"),
    ("<p>A<table><tr><td><p>B</table>C", "<p>A<table><tbody><tr><td><p>B</p></td></tr></tbody></table>C</p>"),
    ("<!DOCTYPE html><p>A<table></table>C", "<p>A</p><table></table>C"),
    ("<font><p>hello<b>cruel</font>world</p>", "<font></font><p><font>hello<b>cruel</b></font><b>world</b></p>"),
    ("<tr><td>loose</td></tr></table></p>", "loose<p></p>"),
    ("<table><tr><td><b>x</td><td>y</table>z", "<table><tbody><tr><td><b>x</b></td><td>y</td></tr></tbody></table>z"),
])
def test_tree_of_overlapping_elements(html, tree):
    assert outline(H.parse(html)) == tree


@pytest.mark.parametrize("html, title", [
    ('<li data-pid="1"><table><p><a>B</a></p></table></li>', "B"),
    ('<li data-pid="1"><b><p><a>A</a></b> rest</p></li>', "A"),
    ('<li data-pid="1"><p><a></a><a>A</a><a> </a><a>B\xa0 C</a></p></li>', "A  B\xa0 C"),
])
def test_listing_in_broken_markup(html, title):
    assert [r[2] for r in H.listings(html)] == [title]


def test_links_collapse_white_space():
    assert H.links('<a href="/a?x=1&amp;y=2">  two\n words </a><a name="n">no</a><a href="">\xa0</a>') == [
        (0, "/a?x=1&y=2", "two words"), (1, "", "\xa0")]


def test_latest_listing_law(spark, medium_dir):
    ids = [r[0] for r in rows_of(jobs.latest_listings(spark, medium_dir))]
    assert len(ids) == len(set(ids))
    all_ids = {r[0] for r in rows_of(jobs.listings(spark, medium_dir).select("listing_id")) if r[0] is not None}
    assert set(ids) == all_ids


def test_empty_pages_have_no_items(spark, medium_dir):
    empty = {r[0] for r in rows_of(jobs.empty_listing_pages(spark, medium_dir))}
    with_items = {r[0] for r in rows_of(jobs.listings(spark, medium_dir).select("page_id"))}
    pages = {r[0] for r in rows_of(jobs.listing_pages(spark, medium_dir).select("page_id"))}
    assert empty == pages - with_items


def test_quote_urls(spark, small_dir):
    watch = rows_of(jobs.read_table(spark, small_dir, "watch_list").select("symbol", "quote_base_url", "active"))
    expected = [(s, b + urllib.parse.quote(s, safe="-._~")) for s, b, a in watch if a]
    assert_same_bag(jobs.quote_fetch_urls(spark, small_dir), expected)


def test_quote_average_law(spark, small_dir):
    prices = rows_of(jobs.quote_prices(spark, small_dir))
    groups = collections.defaultdict(list)
    for _, sym, price, t in prices:
        try:
            value = float(price.strip())
        except ValueError:
            continue
        groups[(t.replace(minute=0, second=0, microsecond=0), sym)].append(value)
    expected = [(h, h + datetime.timedelta(hours=1), s, sum(v) / len(v)) for (h, s), v in groups.items()]
    assert_same_bag(jobs.quote_average_price(spark, small_dir), expected)


def test_fetch_records_failures(spark):
    urls = spark.createDataFrame([("http://a.test/ok",), ("http://b.test/bad",)], "url string")

    def fake(url, agent, timeout):  # made-up responses for the test
        if "bad" in url:
            raise OSError("unreachable")
        return 200, "<p>hi</p>"

    got = {u: (s, h, e is None) for u, s, h, e, _ in rows_of(fetch_pages(urls, fetcher=fake))}
    assert got == {"http://a.test/ok": (200, "<p>hi</p>", True), "http://b.test/bad": (None, None, False)}


def test_quote_urls_reference_sql(spark, medium_dir, duck_medium):
    assert_same_bag(jobs.quote_fetch_urls(spark, medium_dir), duck_medium.sql(jobs.QUOTE_FETCH_URLS_SQL))
