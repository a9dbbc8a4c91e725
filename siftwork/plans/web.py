"""Page jobs: rental listings from search pages, quoted prices from quote pages, fetching.

``listing_pages`` holds ``page_id, url, fetched_at, status, html``;
``quote_pages`` holds ``fetch_id, symbol, url, fetched_at, status, html``;
``watch_list`` names the symbols to poll.  Each ``name(spark, data_dir)``
function returns the result DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.web import plain_decimal, quote_url
from ..operators import text as text_ops
from ..operators import web as ops
from ..session import run_folder
from ..sinks.text import write_lines
from ..sources import crawl
from ..sources.pages import fetch_pages
from ..tables import read_table

LISTING_COLUMNS = ("page_id", "position", "listing_id", "title", "price", "detail_url", "hood")


def listing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listing_pages")


def _all_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.extract_listings(listing_pages(spark, data_dir))


def listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listing of every fetched search page, with its position on the page."""
    return _all_listings(spark, data_dir).select(*LISTING_COLUMNS)


def listing_first_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings with the clean title of their first anchor."""
    return _all_listings(spark, data_dir).select(
        "page_id", "position", "listing_id", F.col("first_title").alias("title")
    )


def page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every link of the fetched listing pages with its target and text."""
    return ops.extract_links(listing_pages(spark, data_dir))


def shared_page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every link of the raw shared web pages (``pages`` table)."""
    return ops.extract_links(read_table(spark, data_dir, "pages"))


def latest_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recently fetched version of each listing."""
    return ops.latest_listings(_all_listings(spark, data_dir))


def listing_price_by_hood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing count and mean asking rent per neighbourhood over the latest versions."""
    return ops.price_by_hood(latest_listings(spark, data_dir))


def underpriced_listings(spark: SparkSession, data_dir: str, least_discount: float = 0.3) -> DataFrame:
    """Current rental listings far below the median rent of their neighbourhood."""
    return ops.underpriced(latest_listings(spark, data_dir), least_discount)


def listing_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sightings of a listing at a different price than its previous sighting."""
    return ops.price_changes(_all_listings(spark, data_dir))


def listing_sightings_per_hood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sightings and distinct listings per neighbourhood and fetch day."""
    return ops.sightings_per_hood(_all_listings(spark, data_dir))


def listing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One report line per listing: ``N title: T, price: P, URL: U, hood: H``."""
    return ops.report_lines(listings(spark, data_dir))


def write_listing_report(lines: DataFrame, output: str) -> None:
    """Report lines as text, pages in ``page_id`` order and listings in position order."""
    ordered = lines.orderBy("page_id", "position").select(F.col("line").alias("value"))
    write_lines(ordered, output)


def listing_title_top_words(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent normalised words of current listing titles, no threshold."""
    titles = latest_listings(spark, data_dir).where(F.col("title").isNotNull())
    return text_ops.top_words(text_ops.token_bag(titles, "title"), k=k, more_than=0)


def empty_listing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetched search pages that yielded no listing: ``fetch_failed`` (no html) or ``no_items``."""
    pages = listing_pages(spark, data_dir).select("page_id", "url", "fetched_at", "status", F.col("html").isNull().alias("failed"))
    with_items = _all_listings(spark, data_dir).select("page_id").distinct()
    empty = pages.join(with_items, "page_id", "left_anti")
    reason = F.when(F.col("failed"), "fetch_failed").otherwise("no_items")
    return empty.select("page_id", "url", "fetched_at", "status", reason.alias("reason"))


def crawl_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the linked but unfetched URLs as a table for ``fetch_pages`` and returns it."""
    stored = f"{run_folder(spark, 'crawl-frontier')}/urls"
    ops.crawl_frontier(listing_pages(spark, data_dir)).write.parquet(stored)
    return spark.read.parquet(stored)


def quote_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quoted price text of every quote page that carries one."""
    return ops.extract_quotes(read_table(spark, data_dir, "quote_pages"))


def quote_average_price(spark: SparkSession, data_dir: str, every: str = "1 hour") -> DataFrame:
    """Hourly mean quoted price per symbol, straight from the quote pages."""
    prices = quote_prices(spark, data_dir).withColumn("value", plain_decimal("price")).where(
        F.col("value").isNotNull()
    )
    grouped = prices.groupBy(F.window("fetched_at", every).alias("w"), "symbol").agg(F.avg("value").alias("average"))
    return grouped.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "symbol", "average"
    )


def quote_fetch_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quote URL of every active symbol on the watch list."""
    watch = read_table(spark, data_dir, "watch_list").where(F.col("active"))
    return watch.select("symbol", quote_url("quote_base_url", "symbol").alias("url"))


def fetch_quote_pages(spark: SparkSession, data_dir: str, timeout_s: float = 100.0) -> DataFrame:
    """Fetches the quote page of every watched symbol and stores responses and failures."""
    urls = quote_fetch_urls(spark, data_dir)
    fetched = fetch_pages(urls, timeout_s=timeout_s)
    stored = f"{run_folder(spark, 'quote-fetch')}/pages"
    urls.join(fetched, "url").write.parquet(stored)
    return spark.read.parquet(stored)


def fetch_listing_pages(spark: SparkSession, data_dir: str, timeout_s: float = 100.0) -> DataFrame:
    """Fetches every distinct search URL of ``listing_pages`` with a browser user agent; stores the results."""
    urls = listing_pages(spark, data_dir).select("url").distinct()
    stored = f"{run_folder(spark, 'listing-fetch')}/pages"
    fetch_pages(urls, timeout_s=timeout_s).write.parquet(stored)
    return spark.read.parquet(stored)


def site_crawl(spark: SparkSession, data_dir: str, max_tries: int = 3) -> DataFrame:
    """Every URL reached from the pages of the first day by following links, the stored pages standing in for the web."""
    folder = run_folder(spark, "site-crawl")
    pages = listing_pages(spark, data_dir)
    crawl.numbered_pages(pages).write.parquet(f"{folder}/web")
    first = pages.agg(F.min(F.to_date("fetched_at")).alias("day"))
    start = pages.join(F.broadcast(first), F.to_date("fetched_at") == F.col("day")).select("url")  # a single row
    return crawl.crawl(start, crawl.recorded_pages(spark.read.parquet(f"{folder}/web")), f"{folder}/crawl", max_tries)


# --- reference SQL (DuckDB, tables as views under their names) ----------------------------------

QUOTE_FETCH_URLS_SQL = """
SELECT symbol, quote_base_url || replace(replace(url_encode(symbol), '+', '%20'), '*', '%2A') AS url
FROM watch_list WHERE active
"""
