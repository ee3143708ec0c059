"""Writing bytes to files named by the data, from the executors.

Files go through ``pyarrow.fs``, so ``root`` may be a local folder or any URI
it understands (``hdfs://``, ``s3://``, ``gs://``): on a cluster it must be
storage every executor can reach.  Each file is written under a temporary
name and then moved into place, so a task that runs twice never leaves a
half-written file.  Paths come from data, so they are checked: a path that is
absolute, empty, or has an empty or ``..`` segment is never written.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.session import ensure_checkpoint_dir
from shoplens.sources.fetch import Fetcher, fetch_with_retries

WRITE_SCHEMA = "url string, path string, status string, bytes long, attempts int, error string"


def safe_relative_path(path: str | None) -> bool:
    """True when ``path`` stays inside the root it is joined to."""
    if not path or path.startswith("/"):
        return False
    return all(seg.strip() not in ("", "..") for seg in path.split("/"))


def _filesystem(root: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(root)


def _write_atomically(filesystem, base: str, path: str, content: bytes) -> None:
    target = posixpath.join(base, path)
    folder = posixpath.dirname(target)
    filesystem.create_dir(folder, recursive=True)
    temp = posixpath.join(folder, f".{posixpath.basename(target)}.{uuid.uuid4().hex}.part")
    with filesystem.open_output_stream(temp) as out:
        out.write(content)
    filesystem.move(temp, target)


def write_blobs(df: DataFrame, path: str, content: str, root: str) -> None:
    """Write each row's ``content`` bytes to ``root/path``.  Rows with an
    unsafe path or no content are skipped."""

    def run(rows) -> None:
        filesystem, base = _filesystem(root)
        for row in rows:
            if row[content] is not None and safe_relative_path(row[path]):
                _write_atomically(filesystem, base, row[path], bytes(row[content]))

    df.select(path, content).foreachPartition(run)


def fetch_to_files(
    plan: DataFrame,
    fetcher: Fetcher,
    root: str,
    attempts: int = 10,
    delay: float = 5.0,
    partitions: int | None = None,
) -> DataFrame:
    """Fetch each ``url`` of a download plan and write it to ``root/path``.

    ``plan`` has ``url, path`` and optionally the ``clash`` and ``unsafe``
    flags of the image download plan.  Returns ``url, path, status, bytes,
    attempts, error`` with status ``written``, ``failed``, ``unsafe`` (path
    rejected) or ``clash`` (several URLs share the path, so none is written).
    Fetch and write happen in the same task; the bytes never enter a shuffle.
    """
    cols = set(plan.columns)
    staged = plan.select(
        "url",
        "path",
        (F.col("clash") if "clash" in cols else F.lit(False)).alias("clash"),
    ).dropDuplicates(["url", "path"])
    # An explicit count: AQE would otherwise coalesce this small shuffle
    # into one task and serialise the requests.
    staged = staged.repartition(partitions or staged.sparkSession.sparkContext.defaultParallelism, "url")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, base = _filesystem(root)
        for pdf in batches:
            rows = []
            for u, p, clash in zip(pdf["url"], pdf["path"], pdf["clash"]):
                if not safe_relative_path(p):
                    rows.append((u, p, "unsafe", None, 0, None))
                    continue
                if clash:
                    rows.append((u, p, "clash", None, 0, None))
                    continue
                data, used, error = fetch_with_retries(fetcher, u, attempts, delay)
                if data is None:
                    rows.append((u, p, "failed", None, used, error))
                    continue
                try:
                    _write_atomically(filesystem, base, p, data)
                except OSError as exc:  # e.g. a name longer than the file system allows
                    rows.append((u, p, "failed", None, used, f"{type(exc).__name__}: {exc}"))
                    continue
                rows.append((u, p, "written", len(data), used, None))
            yield pd.DataFrame(rows, columns=["url", "path", "status", "bytes", "attempts", "error"])

    written = staged.mapInPandas(run, WRITE_SCHEMA)
    # Fetching and writing happen once, here; the status table is read back
    # from the session's checkpoint folder however often it is used.
    ensure_checkpoint_dir(written.sparkSession)
    return written.checkpoint(eager=True)
