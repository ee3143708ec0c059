"""Web pages as WARC archives with one merged index of all captures.

Every task writes its pages to archives of its own and sorts the captures it
wrote by URL key and time: a run. The runs are then merged: the keys are cut
into ranges, and each range is merged by one task from its part of every run
with a tree of losers. The result lists the captures of every URL in the order of
their times, over all archives, and says where each record lies.

A payload that another page already has is written once; the other pages get
a ``revisit`` record that refers to it.
"""

from __future__ import annotations

import hashlib
import posixpath
import uuid
import zlib
from collections.abc import Iterator, Sequence
from itertools import groupby

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import stored

# Payloads below this size are always written whole.
REVISIT_BYTES = 100
# An archive is closed once it holds this much.
ARCHIVE_BYTES = 1 << 30

RECORD_ID = "urn:x-page:"
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

CAPTURES = "url_key string, captured_at string, page_id long, record_type string, archive string, offset long, length long, run string, place int"
RECORDS = "page_id long, url string, captured_at string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
_KINDS = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
_RECORD_SCHEMA = pa.schema([(name, _KINDS[kind]) for name, kind in (c.split() for c in f"capture long, {RECORDS}".split(", "))])


def url_key(url: str) -> Column:
    """Sort key of a URL: its host from the top domain down, then path and query, in lower case.

    Scheme, user, port, a leading ``www.`` and the fragment don't count. NULL gives an empty key.
    """
    parts = r"(?i)^(?:[a-z][a-z0-9+.-]*:)?(?://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)(?::[0-9]*)?([^#]*)"
    host = F.lower(F.regexp_extract(url, parts, 1))
    path = F.lower(F.regexp_extract(url, parts, 2))
    key = F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), F.when(path == "", "/").otherwise(path))
    return F.coalesce(key, F.lit(""))


def _header_value(value: str) -> str:
    """Escape what would end a header line."""
    return "".join(c if c > " " and c != "\x7f" else f"%{ord(c):02X}" for c in value)


def _record(page_id: int | None, url: str | None, time: str, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One compressed WARC record. A revisit keeps the HTTP header only, whose length is that of the payload."""
    revisit = refers_to is not None
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    if not revisit:
        block += payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <{RECORD_ID}{'' if page_id is None else page_id}>",
        f"WARC-Date: {time}",
        f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        head.append(f"WARC-Target-URI: {_header_value(url)}")
    if revisit:
        head += [f"WARC-Profile: {IDENTICAL_PAYLOAD}", f"WARC-Refers-To: <{RECORD_ID}{refers_to}>"]
    whole = "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"
    packer = zlib.compressobj(wbits=31)
    return packer.compress(whole) + packer.flush()


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode().split("\r\n")[1:]
    return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def _page_of(record_id: str) -> int | None:
    number = record_id.strip("<>").removeprefix(RECORD_ID)
    return int(number) if number else None


def parse_record(packed: bytes) -> dict:
    """The parts of one compressed record, named as the columns that :func:`read_records` returns."""
    head, _, block = zlib.decompress(packed, wbits=31).partition(b"\r\n\r\n")
    warc = _fields(head)
    http, _, payload = block[: int(warc["content-length"])].partition(b"\r\n\r\n")
    revisit = warc["warc-type"] == "revisit"
    return {
        "page_id": _page_of(warc["warc-record-id"]),
        "url": warc.get("warc-target-uri"),
        "captured_at": warc["warc-date"],
        "record_type": warc["warc-type"],
        "refers_to": _page_of(warc["warc-refers-to"]) if revisit else None,
        "payload_bytes": int(_fields(http)["content-length"]),
        "payload_digest": warc["warc-payload-digest"].removeprefix("sha256:"),
        "payload": None if revisit else payload,
    }


def merge_runs(runs: Sequence[Sequence]) -> Iterator:
    """Merge sorted runs with a tree of losers; equal items come in the order of the runs.

    Each inner node remembers who lost there, so the next item costs one
    comparison per level on the winner's path.
    """
    k = len(runs)
    rest = [iter(run) for run in runs]
    heads = [next(items, None) for items in rest]

    def before(a: int, b: int) -> bool:
        if heads[a] is None or heads[b] is None:
            return heads[a] is not None
        return heads[a] < heads[b] or (a < b and not heads[b] < heads[a])

    best = [0] * k + list(range(k))
    losers = [0] * k
    for node in range(k - 1, 0, -1):
        a, b = best[2 * node], best[2 * node + 1]
        best[node], losers[node] = (a, b) if before(a, b) else (b, a)
    winner = best[1] if k else 0
    while k and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(rest[winner], None)
        node = (winner + k) // 2
        while node:
            if before(losers[node], winner):
                winner, losers[node] = losers[node], winner
            node //= 2


def _write(folder: str):
    """Write archives under ``folder`` and return the captures of each task as one sorted run."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = fs.FileSystem.from_uri(folder)
        out, archive, offset, found = None, None, 0, []
        for batch in batches:
            names = ("url_key", "page_id", "url", "captured_at", "html", "digest", "refers_to")
            for key, page, url, time, html, digest, refers_to in zip(*[batch.column(n).to_pylist() for n in names]):
                if out is None or offset >= ARCHIVE_BYTES:
                    if out is not None:
                        out.close()
                    # A task that runs again writes new archives; only those of the run that is kept are listed.
                    archive, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = files.open_output_stream(posixpath.join(base, archive), compression=None)
                packed = _record(page, url, time, html.encode(), digest, refers_to)
                out.write(packed)
                found.append((key, time, page, "response" if refers_to is None else "revisit", archive, offset, len(packed)))
                offset += len(packed)
        if out is None:
            return
        out.close()
        found.sort(key=_capture_order)
        run = uuid.uuid4().hex
        names = [c.split()[0] for c in CAPTURES.split(", ")]
        for low in range(0, len(found), 50_000):
            part = found[low : low + 50_000]
            columns = [pa.array(c) for c in zip(*part)]
            columns[2] = columns[2].cast(pa.int64())
            columns += [pa.array([run] * len(part)), pa.array(range(low, low + len(part)), pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, names)

    return write


def _capture_order(capture: Sequence) -> tuple:
    """URL key, time and page, those without a page first."""
    return capture[0], capture[1], capture[2] is not None, capture[2] or 0


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the parts of all runs that fall into this task's range of keys."""
    parts = list(batches)
    if not parts:
        return
    table = pa.Table.from_batches(parts).combine_chunks()
    order = zip(*[table.column(c).to_pylist() for c in ("url_key", "captured_at", "page_id", "run")])
    captures = ((*_capture_order(c), c[3], i) for i, c in enumerate(order))
    runs = [[(*c[:4], c[5]) for c in run] for _, run in groupby(captures, key=lambda c: c[4])]
    yield from table.take(pa.array([c[4] for c in merge_runs(runs)], pa.int64())).to_batches(max_chunksize=50_000)


def write_archives(pages: DataFrame, folder: str, captured_at: Column) -> DataFrame:
    """Write a record for every page and return the merged index of all captures.

    ``folder`` must exist and be reachable by all executors. Reads ``page_id``,
    ``url`` and ``html``, and the time of capture from ``captured_at``. Of
    pages with equal payloads of 100 bytes or more, the one with the smallest
    page_id is a ``response`` and the others revisit it.

    Returns ``url_key, captured_at, page_id, record_type, archive, offset,
    length`` and ``capture``, which grows with the order of URL key, time and
    page_id over all archives. A NULL html is an empty payload, a NULL url has
    an empty key, a NULL time is the start of 1970, rows without page_id are
    always written whole, and repeated rows get a record each. No rows give an empty index.
    """
    html = F.coalesce("html", F.lit(""))
    time = F.date_format(F.coalesce(captured_at.cast("timestamp_ntz"), F.lit("1970-01-01").cast("timestamp_ntz")), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    whole = pages.select(
        "page_id", "url", url_key("url").alias("url_key"), time.alias("captured_at"), html.alias("html"),
        F.sha2(html.cast("binary"), 256).alias("digest"),
    )
    large = whole.where((F.octet_length("html") >= REVISIT_BYTES) & F.col("page_id").isNotNull()).select("page_id", "digest")
    first = large.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last")).where("last > refers_to")
    revisits = stored(large.join(first, "digest").where("page_id > refers_to").select("page_id", "digest", "refers_to").distinct())
    runs = stored(whole.join(revisits, ["page_id", "digest"], "left").mapInArrow(_write(folder), CAPTURES))

    ranges = runs.repartitionByRange("url_key", "captured_at", "page_id").sortWithinPartitions("run", "place")
    merged = ranges.mapInArrow(_merge, CAPTURES).drop("run", "place")
    return stored(merged.withColumn("capture", F.monotonically_increasing_id()))


def read_records(captures: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """Read the records that an index lists.

    Returns ``capture, page_id, url, captured_at, record_type, refers_to,
    payload_bytes, payload_digest`` and ``payload`` (NULL for revisits, or
    throughout without ``payloads``). A payload that doesn't match its digest is an error.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = fs.FileSystem.from_uri(folder)
        name, archive = None, None
        for batch in batches:
            found, size = [], 0
            for capture, where, offset, length in zip(*[batch.column(c).to_pylist() for c in ("capture", "archive", "offset", "length")]):
                if where != name:
                    if archive is not None:
                        archive.close()
                    name, archive = where, files.open_input_file(posixpath.join(base, where))
                archive.seek(offset)
                record = parse_record(archive.read(length))
                payload = record["payload"]
                if payload is not None and hashlib.sha256(payload).hexdigest() != record["payload_digest"]:
                    raise ValueError(f"damaged record at {offset} of {where}")
                if not payloads:
                    record["payload"] = None
                found.append({"capture": capture, **record})
                size += len(record["payload"] or b"")
                if size > 1 << 25:
                    yield pa.RecordBatch.from_pylist(found, schema=_RECORD_SCHEMA)
                    found, size = [], 0
            yield pa.RecordBatch.from_pylist(found, schema=_RECORD_SCHEMA)
        if archive is not None:
            archive.close()

    places = captures.select("capture", "archive", "offset", "length")
    ordered = places.repartitionByRange("archive", "offset").sortWithinPartitions("archive", "offset")
    return ordered.mapInArrow(read, f"capture long, {RECORDS}")
