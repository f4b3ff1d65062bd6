"""Fetching feed documents from the feed service, many windows in parallel.

Requests are rows of a DataFrame (one per window); each Spark task fetches the requests of
its partition, so the number of partitions caps how many fetches run at once. Every response
becomes a *landed document* row with the same columns as the ``feed_documents`` table, ready
for the loaders. Fetches have a timeout, and a fetch without an answer gives no row instead of
failing the job, so one bad window never loses the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from temblor.schema import FEED_DOCUMENT_SCHEMA

FETCH_TIMEOUT_SECONDS = 30.0
MAX_PARALLEL_FETCHES = 32
_RESPONSE_SCHEMA = "request_url string, fetched_at timestamp, http_status int, body string"


def _fetcher(timeout: float):
    """A partition function fetching every URL of its batches.

    Everything it uses is defined inside it, so it ships to Python workers by value.
    """
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import datetime as dt_
        import time as time_
        import urllib.error as uerror
        import urllib.request as urequest

        import pandas as pd_

        def fetch_one(url: str) -> tuple[int | None, str | None]:
            try:
                with urequest.urlopen(url, timeout=timeout) as response:
                    status = getattr(response, "status", None) or 200
                    return status, response.read().decode("utf-8", errors="replace")
            except uerror.HTTPError as err:
                return err.code, err.read().decode("utf-8", errors="replace")
            except (OSError, ValueError):
                return None, None

        for pdf in batches:
            statuses, bodies, stamps = [], [], []
            for url in pdf["request_url"]:
                status, body = fetch_one(url)
                statuses.append(status)
                bodies.append(body)
                stamps.append(dt_.datetime.fromtimestamp(time_.time(), dt_.timezone.utc))
            yield pd_.DataFrame({
                "request_url": pdf["request_url"],
                "fetched_at": pd_.to_datetime(pd_.Series(stamps, dtype="object"), utc=True),
                "http_status": pd_.array(statuses, dtype="Int32"),
                "body": pd_.Series(bodies, dtype="object"),
            })
    return fetch


def fetch_documents(requests: DataFrame, feed: str = "window",
                    timeout: float = FETCH_TIMEOUT_SECONDS,
                    max_parallel: int = MAX_PARALLEL_FETCHES) -> DataFrame:
    """Fetch ``request_url`` of every request row and return the landed documents that came, each
    with its ``request_url``.

    ``requests`` has ``request_url`` and, for window fetches, ``window_start``,
    ``window_end`` and ``min_magnitude``. ``doc_id`` is a hash of the URL and fetch time,
    and ``source_path`` is the URL.
    """
    keyed = requests.select("request_url", *[c for c in ("window_start", "window_end",
                                                          "min_magnitude")
                                             if c in requests.columns]).distinct()
    responses = (keyed.select("request_url").repartition(max_parallel, "request_url")
                 .mapInPandas(_fetcher(timeout), _RESPONSE_SCHEMA))
    landed = keyed.join(responses.where("body is not null"), "request_url")
    cols = []
    for field in FEED_DOCUMENT_SCHEMA.fields:
        name = field.name
        if name == "doc_id":
            c = F.abs(F.xxhash64("request_url", "fetched_at"))
        elif name == "feed":
            c = F.lit(feed)
        elif name == "source_path":
            c = F.col("request_url")
        elif name in landed.columns:
            c = F.col(name)
        else:
            c = F.lit(None)
        cols.append(c.cast(field.dataType).alias(name))
    return landed.select(*cols, "request_url")
