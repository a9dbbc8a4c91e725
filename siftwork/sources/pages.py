"""Fetching pages over HTTP as a Spark job.

URLs are spread over tasks by host, so each task talks to few hosts and can
pace itself; every response or failure becomes a row.  Fetching has side
effects and retried tasks fetch again, so callers write the result out once
and work from the stored copy.
"""

from __future__ import annotations

import datetime
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FETCH_SCHEMA = "url string, status int, html string, error string, fetched_at timestamp"
BROWSER_USER_AGENT = "Mozilla/5.0 (X11; Linux x86_64) AppleWebKit/537.36 (KHTML, like Gecko) Chrome/120.0 Safari/537.36"

# A fetcher takes (url, user_agent, timeout_s) and returns (status, body text).
Fetcher = Callable[[str, str, float], tuple[int, str]]


def http_fetch(url: str, user_agent: str, timeout_s: float) -> tuple[int, str]:
    request = urllib.request.Request(url, headers={"User-Agent": user_agent})
    try:
        with urllib.request.urlopen(request, timeout=timeout_s) as response:
            charset = response.headers.get_content_charset() or "utf-8"
            return response.status, response.read().decode(charset, errors="replace")
    except urllib.error.HTTPError as err:
        body = err.read().decode("utf-8", errors="replace") if err.fp else ""
        return err.code, body


def fetch_pages(urls: DataFrame, url_col: str = "url", user_agent: str = BROWSER_USER_AGENT,
                timeout_s: float = 100.0, min_interval_s: float = 0.0, fetcher: Fetcher | None = None,
                partitions: int | None = None, slots_per_host: int = 8) -> DataFrame:
    """``(url, status, html, error, fetched_at)`` for every URL; failures keep ``error`` and NULL html.

    The URLs of one host are spread over ``slots_per_host`` slots, which fetch at
    the same time; ``min_interval_s`` is the pause of each slot.
    """
    fetch = fetcher or http_fetch
    host = F.regexp_extract(F.col(url_col), r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1)
    spread = urls.select(F.col(url_col).alias("url")).repartition(*([partitions] if partitions else []), host, F.pmod(F.xxhash64(url_col), F.lit(slots_per_host)))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for url in batch["url"]:
                started = datetime.datetime.now(datetime.timezone.utc)
                try:
                    status, html = fetch(url, user_agent, timeout_s)
                    out.append((url, status, html, None, started))
                except Exception as err:  # every failure is recorded as data
                    out.append((url, None, None, f"{type(err).__name__}: {err}", started))
                if min_interval_s:
                    time.sleep(min_interval_s)
            frame = pd.DataFrame(out, columns=["url", "status", "html", "error", "fetched_at"])
            frame["status"] = frame["status"].astype("Int32")
            yield frame

    return spread.mapInPandas(run, FETCH_SCHEMA)
