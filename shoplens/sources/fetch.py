"""Fetching URLs from executors, with retries.

The fetcher is a callable ``url -> bytes`` supplied by the caller (an HTTP
client with its headers and timeout, a cloud storage reader, a test double);
it raises on failure.  URLs are de-duplicated and spread over ``partitions``
tasks by hash, so the number of tasks bounds the requests in flight.  A
failed call is retried ``attempts`` times, ``delay`` seconds apart.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.session import ensure_checkpoint_dir

Fetcher = Callable[[str], bytes]

FETCH_SCHEMA = "url string, status string, content binary, attempts int, error string"


def fetch_with_retries(fetcher: Fetcher, url: str, attempts: int, delay: float) -> tuple[bytes | None, int, str | None]:
    """``(content, attempts used, last error)``; content is None on failure."""
    error = None
    for attempt in range(1, attempts + 1):
        try:
            return bytes(fetcher(url)), attempt, None
        except Exception as exc:  # retried, then reported in the error column
            error = f"{type(exc).__name__}: {exc}"
            if attempt < attempts and delay > 0:
                time.sleep(delay)
    return None, attempts, error


def fetch_urls(
    df: DataFrame,
    url: str,
    fetcher: Fetcher,
    attempts: int = 10,
    delay: float = 5.0,
    partitions: int | None = None,
) -> DataFrame:
    """``url, status, content, attempts, error`` for each distinct URL of ``df``.

    ``status`` is ``ok`` or ``failed``.  The result is checkpointed, so each
    URL is requested once however often it is used.  Use this where the bodies are read
    by later steps (pages, playlists); for files that only need storing,
    :func:`shoplens.sinks.blobs.fetch_to_files` keeps bytes out of the plan.
    """
    urls = df.select(F.col(url).alias("url")).where(F.col("url").isNotNull()).distinct()
    # An explicit count: AQE would otherwise coalesce this small shuffle
    # into one task and serialise the requests.
    urls = urls.repartition(partitions or urls.sparkSession.sparkContext.defaultParallelism, "url")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for u in pdf["url"]:
                content, used, error = fetch_with_retries(fetcher, u, attempts, delay)
                rows.append((u, "ok" if content is not None else "failed", content, used, error))
            yield pd.DataFrame(rows, columns=["url", "status", "content", "attempts", "error"])

    fetched = urls.mapInPandas(run, FETCH_SCHEMA)
    # Stored once in the session's checkpoint folder: later steps (and a
    # re-planned join) read the bodies instead of requesting them again.
    ensure_checkpoint_dir(fetched.sparkSession)
    return fetched.checkpoint(eager=True)
