"""Fetching URL bodies on the executors.

A table of URLs becomes a table of responses: the URLs are spread over
``partitions`` tasks and each task fetches its share with ``urllib`` inside
``mapInPandas`` (the only place the jobs make network calls). A task makes several
requests at once, but few to the same host. What got no response, or one that asks
to come again later, is tried once more after a wait. Every URL gives
exactly one row: status and body for any HTTP response (errors included),
or NULL status and an error text when no response arrived. Results are
appended to a landed table by the caller, so a URL that has landed is never
fetched again; a task retried after an executor loss refetches only its own
share before its output is committed.
"""

from __future__ import annotations

import datetime as dt
import time
import urllib.error
import urllib.request
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import Iterator
from urllib.parse import urlsplit

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FETCH_SCHEMA = ("url STRING, status INT, body STRING, error STRING, "
                "fetched_at TIMESTAMP_NTZ")


#: Requests that a task makes at once, in all and to one host.
REQUESTS, REQUESTS_PER_HOST = 16, 2
#: Seconds before a failed fetch is tried again.
RETRY_WAIT = 60.0
#: HTTP statuses of servers that are busy or failing for the moment.
TEMPORARY = {408, 429, 500, 502, 503, 504}


def fetch_one(url: str, timeout: float) -> tuple:
    fetched_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            status = getattr(resp, "status", None) or 200
            body = resp.read().decode("utf-8", errors="replace")
            return url, int(status), body, None, fetched_at
    except urllib.error.HTTPError as exc:
        body = exc.read().decode("utf-8", errors="replace") if exc.fp else None
        return url, int(exc.code), body, None, fetched_at
    except Exception as exc:
        return url, None, None, f"{type(exc).__name__}: {exc}", fetched_at


def _host(url: str) -> str:
    try:
        return urlsplit(url).netloc.lower()
    except ValueError:
        return ""


def fetch_all(urls: list[str], timeout: float) -> list[tuple]:
    """Fetch ``urls`` at the same time; those of a host share a few lines of requests."""
    hosts = defaultdict(list)
    for url in urls:
        hosts[_host(url)].append(url)
    lines = [own[i::REQUESTS_PER_HOST] for own in hosts.values() for i in range(REQUESTS_PER_HOST)]
    with ThreadPoolExecutor(REQUESTS) as pool:
        done = pool.map(lambda line: [fetch_one(url, timeout) for url in line], filter(None, lines))
        return [row for rows in done for row in rows]


def may_recover(row: tuple) -> bool:
    """Whether another try can help: not if the URL itself can't be read."""
    _, status, _, error, _ = row
    return status in TEMPORARY or status is None and not error.startswith("ValueError")


def _fetch_batches(batches: Iterator[pd.DataFrame], timeout: float, retry_wait: float
                   ) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = fetch_all(batch["url"].tolist(), timeout)
        if again := [row[0] for row in rows if may_recover(row)]:
            time.sleep(retry_wait)
            rows = [row for row in rows if not may_recover(row)] + fetch_all(again, timeout)
        out = pd.DataFrame(rows, columns=["url", "status", "body", "error", "fetched_at"])
        out["status"] = out["status"].astype("Int32")
        yield out


def fetch_urls(urls: DataFrame, partitions: int = 8, timeout: float = 30.0,
               retry_wait: float = RETRY_WAIT) -> DataFrame:
    """One response row per distinct URL, fetched on the executors."""
    return (urls.select("url").where(F.col("url").isNotNull()).distinct()
            .repartition(partitions)
            .mapInPandas(partial(_fetch_batches, timeout=timeout, retry_wait=retry_wait), FETCH_SCHEMA))
