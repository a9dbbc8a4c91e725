"""Page operators: listings, links and quoted prices extracted from fetched HTML.

Extraction is per page, so it runs as ``mapInArrow`` over the pages table with
only the id and the HTML crossing into Python; everything after it (latest
versions, price changes, report lines, aggregates) is DataFrame code.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.web import resolve_url
from . import html as H

LISTING_FIELDS = {
    "position": "int", "listing_id": "bigint", "title": "string", "price": "string", "detail_url": "string",
    "hood": "string", "first_title": "string",
}
LINK_FIELDS = {"position": "int", "href": "string", "text": "string"}
ARROW_TYPES = {"int": pa.int32(), "bigint": pa.int64(), "string": pa.string()}
#: Pages whose items a Python worker holds before it hands them on.
PAGES_AT_ONCE = 16
QUOTE_SCHEMA = "fetch_id bigint, symbol string, price string, fetched_at timestamp"


def page_items(pages: pa.RecordBatch, parse: Callable[[str], list[tuple]], fields: dict[str, str]) -> Iterator[pa.RecordBatch]:
    """The items that ``parse`` finds in the ``html`` of each page, after the page's other columns.

    Pages become Python text one at a time and their items leave after a few pages, so the memory
    needed does not depend on how many pages a batch or a task has.
    """
    kept = pages.drop_columns(["html"])
    for start in range(0, pages.num_rows, PAGES_AT_ONCE):
        page_of, items = [], []
        for at in range(start, min(start + PAGES_AT_ONCE, pages.num_rows)):
            found = parse(pages["html"][at].as_py())
            page_of += [at] * len(found)
            items += found
        columns = zip(*items) if items else [()] * len(fields)
        found_columns = [pa.array(column, ARROW_TYPES[kind]) for column, kind in zip(columns, fields.values())]
        yield pa.RecordBatch.from_arrays(kept.take(pa.array(page_of, pa.int64())).columns + found_columns, [*kept.schema.names, *fields])


def _extract(pages: DataFrame, parse: Callable[[str], list[tuple]], fields: dict[str, str], keep: tuple[str, ...]) -> DataFrame:
    """One row per item that ``parse`` finds in a page's HTML, with the page's ``keep`` columns before its fields."""
    source = pages.where(F.col("html").isNotNull()).select(*keep, "html")
    schema = [f"{f.name} {f.dataType.simpleString()}" for f in source.schema if f.name != "html"]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from page_items(batch, parse, fields)

    return source.mapInArrow(rows, ", ".join(schema + [f"{name} {kind}" for name, kind in fields.items()]))


def extract_listings(pages: DataFrame) -> DataFrame:
    """Listings of each page with ``page_id``, ``fetched_at``, ``position``, ``listing_id`` and the text fields."""
    return _extract(pages, H.listings, LISTING_FIELDS, ("page_id", "fetched_at"))


def extract_links(pages: DataFrame, keep: tuple[str, ...] = ("page_id",)) -> DataFrame:
    """Every ``a`` element with an ``href`` of each page, with its position, target and text."""
    return _extract(pages, H.links, LINK_FIELDS, keep)


def extract_quotes(pages: DataFrame) -> DataFrame:
    """``(fetch_id, symbol, price, fetched_at)`` of quote pages that carry a price.

    ``fetched_at`` is truncated to milliseconds; the price is the text without
    commas.  Works on batch and streaming pages alike.
    """
    src = pages.select(
        "fetch_id", "symbol", "html", F.timestamp_millis(F.unix_millis("fetched_at")).alias("fetched_at")
    ).where(F.col("html").isNotNull())

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prices = [H.quote_price(h) for h in batch["html"]]
            out = batch.drop(columns=["html"]).assign(price=prices)
            yield out[out["price"].notna()][["fetch_id", "symbol", "price", "fetched_at"]]

    return src.mapInPandas(rows, QUOTE_SCHEMA)


def latest_listings(listings: DataFrame) -> DataFrame:
    """Per ``listing_id`` the occurrence on the latest fetched page (ties: larger page_id, smaller position)."""
    best = F.max(F.struct(
        F.col("fetched_at"), F.col("page_id"), (-F.col("position")).alias("neg_position"),
        "title", "price", "detail_url", "hood",
    ))
    latest = listings.where(F.col("listing_id").isNotNull()).groupBy("listing_id").agg(best.alias("b"))
    return latest.select(
        "listing_id", "b.page_id", "b.fetched_at", "b.title", "b.price", "b.detail_url", "b.hood"
    )


def price_changes(listings: DataFrame) -> DataFrame:
    """Sightings whose price differs (as text, NULL-aware) from the listing's previous sighting."""
    seen = listings.where(F.col("listing_id").isNotNull())
    w = Window.partitionBy("listing_id").orderBy("fetched_at", "page_id", "position")
    prev = seen.select(
        "page_id", "position", "listing_id", "fetched_at",
        F.lag("price").over(w).alias("old_price"),
        F.col("price").alias("new_price"),
        F.row_number().over(w).alias("n"),
    )
    return prev.where((F.col("n") > 1) & ~F.col("old_price").eqNullSafe(F.col("new_price"))).drop("n")


def report_lines(listings: DataFrame) -> DataFrame:
    """``(page_id, position, line)``: ``N title: T, price: P, URL: U, hood: H`` with ``null`` for NULLs."""
    def field(c: str):
        return F.coalesce(F.col(c), F.lit("null"))

    line = F.concat(
        F.col("position").cast("string"), F.lit(" title: "), field("title"), F.lit(", price: "), field("price"),
        F.lit(", URL: "), field("detail_url"), F.lit(", hood: "), field("hood"),
    )
    return listings.select("page_id", "position", line.alias("line"))


def price_by_hood(latest: DataFrame) -> DataFrame:
    """Listings count and mean asking rent per neighbourhood (prices written as ``$digits``)."""
    priced = latest.where(F.col("hood").isNotNull() & F.col("price").rlike(r"^\$[0-9]+$"))
    value = F.regexp_replace("price", r"^\$", "").cast("double")
    return priced.groupBy("hood").agg(F.count("*").alias("listings"), F.avg(value).alias("avg_price"))


def underpriced(latest: DataFrame, least_discount: float = 0.3) -> DataFrame:
    """Current listings that ask at least ``least_discount`` less than the median rent of their neighbourhood.

    Rents are prices written as ``$digits``, zeros left out.
    """
    rents = latest.where(F.col("hood").isNotNull() & F.col("price").rlike(r"^\$[0-9]+$")).withColumn("rent", F.regexp_replace("price", r"^\$", "").cast("double")).where("rent > 0")
    medians = rents.groupBy("hood").agg(F.median("rent").alias("median_rent"))
    compared = rents.join(medians, "hood").withColumn("discount", 1 - F.col("rent") / F.col("median_rent"))
    return compared.where(F.round("discount", 6) >= least_discount).select("listing_id", "title", "detail_url", "hood", "rent", "median_rent", "discount")


def sightings_per_hood(listings: DataFrame) -> DataFrame:
    """``(hood, day, sightings, listings)``: sightings and distinct listing ids by UTC day of the fetch."""
    return listings.groupBy("hood", F.to_date("fetched_at").alias("day")).agg(
        F.count("*").alias("sightings"), F.countDistinct("listing_id").alias("listings"))


def crawl_frontier(pages: DataFrame) -> DataFrame:
    """``(url, pages, first_seen)``: link targets that no page has been fetched from, fragments cut off.

    Links that don't lead to an absolute http or https URL are left out.  A page whose
    fetch failed stays a target.
    """
    links = extract_links(pages, keep=("page_id", "url", "fetched_at"))
    found = links.select(resolve_url("url", "href").alias("url"), "page_id", "fetched_at").where(F.col("url").rlike("^(?i)https?://[^/?]"))
    done = pages.where((F.col("status") == 200) & F.col("html").isNotNull()).select("url")
    # a page's repeated links become one row before the shuffle on the URL
    once = found.groupBy("url", "page_id").agg(F.min("fetched_at").alias("fetched_at"))
    targets = once.groupBy("url").agg(F.count("*").alias("pages"), F.min("fetched_at").alias("first_seen"))
    return targets.join(done, "url", "left_anti")


def registry_changes(listings: DataFrame) -> DataFrame:
    """``(listing_id, first, last, sightings)``: what some sightings say about each listing; see ``merge_registry``."""
    return listings.where(F.col("listing_id").isNotNull()).groupBy("listing_id").agg(
        F.min(F.struct("fetched_at", "page_id", "position", "price")).alias("first"),
        F.max(F.struct("fetched_at", "page_id", (-F.col("position")).alias("back"), "title", "detail_url", "hood", "price")).alias("last"),
        F.count("*").alias("sightings"),
    )
