"""Long exact repeats within and across documents by a sparse suffix array.

Of all places in the texts only minimisers are kept: those where the hash of
the next words is smallest within a window. A repeat long enough holds a whole
window, so its copies keep the same minimiser. The suffixes that begin at
minimisers seen more than once are sorted, neighbours are compared, and what
agrees is extended to the left and right word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shoplens.llm.storage import stored
from shoplens.llm.words import SPACED, U64, Words, mixed, words

LAST = np.uint64(0xFFFFFFFFFFFFFFFF)
UNNAMED = -(2**63)  # stands for a NULL id


def _ahead(values: np.ndarray, by: int, fill: np.uint64) -> np.ndarray:
    out = np.full(len(values), fill)
    if by < len(values):
        out[: len(values) - by] = values[by:]
    return out


def seeds(found: Words, seed: int) -> np.ndarray:
    """Hash of the ``seed`` words from each word on; LAST where the text ends sooner."""
    power, width, total, done = found.hash, 1, np.zeros(len(found.hash), np.uint64), 0
    while width <= seed:
        if seed & width:
            total = mixed(total * U64(31) + _ahead(power, done, U64(0)))
            done += width
        power = mixed(power * U64(33) + _ahead(power, width, U64(0)))
        width *= 2
    end = np.repeat(found.first[1:], found.counts())
    total[np.arange(len(total)) + seed > end] = LAST
    return total


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` values from every place on."""
    low, have = values, 1
    while have < width:
        step = min(have, width - have)
        low = np.minimum(low, _ahead(low, step, LAST))
        have += step
    return low


def minimisers(hashed: np.ndarray, window: int) -> np.ndarray:
    """Places that hold the smallest hash of some window of ``window`` places."""
    low = _lowest(hashed, window)
    # A place is chosen if the highest of the lows of its windows is its own hash.
    back = LAST - _lowest((LAST - low)[::-1], window)[::-1]
    return np.flatnonzero((back == hashed) & (hashed != LAST))


def _contexts(found: Words, place: np.ndarray, seed: int, reach: int) -> np.ndarray:
    """The ``reach`` words before each seed, nearest first, and those after it; 0 where the text ends."""
    short = (found.hash >> U64(32)).astype(np.uint32) | np.uint32(1)
    text = np.searchsorted(found.first, place, side="right") - 1
    steps = np.arange(reach)
    at = np.concatenate([place[:, None] - 1 - steps, place[:, None] + seed + steps], axis=1)
    inside = (at >= found.first[text][:, None]) & (at < found.first[text + 1][:, None])
    return np.where(inside, short[np.where(inside, at, 0)], np.uint32(0))


def _sort_keys(start: np.ndarray, context: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For 0, 1, 2 ... words to the left of the seed: which suffixes reach so far, and what they read from there.

    The words read to the right fill up the length asked for.
    """
    reach = context.shape[1] // 2
    before, after = context[:, :reach].T, context[:, reach:].T
    right = [np.zeros(len(start), np.uint64)]
    for word in after:
        right.append(mixed(right[-1] * U64(31) + word))
    left = start
    for back in range(reach + 1):
        if back:
            left = mixed(left * U64(33) + before[back - 1])
        reached = np.ones(len(start), bool)
        if back:
            reached &= before[back - 1] > 0
        if back < reach:
            reached &= after[reach - back - 1] > 0
        yield np.flatnonzero(reached), mixed(left * U64(35) + right[reach - back])[reached]


def _matrix(column: pa.ChunkedArray | pa.Array, reach: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint32).reshape(-1, 2 * reach)


def _compare(table: pa.Table, reach: int) -> pa.Table:
    """Sort suffixes for every reach to the left and extend those that agree with a neighbour."""
    start = table["start"].to_numpy().view(np.uint64)
    doc = table["doc_id"].to_numpy()
    least, most = np.full(len(start), reach + 1), np.full(len(start), -1)
    other = np.zeros(len(start), np.int64)
    for back, (at, key) in enumerate(_sort_keys(start, _matrix(table["context"], reach))):
        if not len(at):
            continue
        order = np.argsort(key, kind="stable")
        at, key = at[order], key[order]
        first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        size = np.diff(np.append(first, len(key)))
        low = np.repeat(np.minimum.reduceat(doc[at], first), size)
        high = np.repeat(np.maximum.reduceat(doc[at], first), size)
        alike = np.repeat(size, size) > 1
        at, low, high = at[alike], low[alike], high[alike]
        least[at] = np.minimum(least[at], back)
        most[at] = back
        other[at] = np.where(low == doc[at], high, low)
    kept = np.flatnonzero(most >= 0)
    return pa.table(
        {
            "row": table["row"].take(pa.array(kept)), "doc_id": doc[kept], "place": table["place"].take(pa.array(kept)),
            "least": least[kept].astype(np.int32), "most": most[kept].astype(np.int32), "other_doc_id": other[kept],
        }
    )


def repeated_spans(
    docs: DataFrame,
    least_words: int = 50,
    seed: int = 20,
    id_col: str = "doc_id",
    text_col: str = "text",
    many: int = 2000,
) -> DataFrame:
    """Spans of at least ``least_words`` words that occur elsewhere word for word.

    Returns doc_id, begin and end (word positions, end exclusive), n_words and
    other_doc_id (a document with the same words). Overlapping spans are
    merged. Both copies are reported.

    Words lie between white space; A-Z count as a-z. NULL and empty texts have
    no spans. Different texts with one id keep spans of their own; rows that
    repeat id and text count as copies of each other and are reported once. An
    empty table gives an empty one. No repeat is missed.

    Suffixes are sorted in buckets of bounded size. Those whose minimiser
    occurs more than ``many`` times would not fit one: of these, equal
    surroundings are first counted together, and what differs is compared by a
    grouping spread over all tasks.
    """
    reach = least_words - seed
    doc_id = F.coalesce(F.col(id_col).cast("long"), F.lit(UNNAMED))
    docs = docs.select(doc_id.alias("doc_id"), F.col(text_col).alias("text")).withColumn("row", F.xxhash64("doc_id", "text"))

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found in words(batch["text"], SPACED):
                hashed = seeds(found, seed)
                place = minimisers(hashed, reach + 1)
                text = np.searchsorted(found.first, place, side="right") - 1
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(hashed[place].view(np.int64)),
                        batch["row"].take(pa.array(text + found.rows.start)),
                        pa.array((place - found.first[text]).astype(np.int32)),
                    ],
                    ["start", "row", "place"],
                )

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found in words(batch["text"], SPACED):
                lists = [batch["places"][i].values for i in range(found.rows.start, found.rows.stop)]
                flat = pa.concat_arrays(lists)
                text = np.repeat(np.arange(len(lists)), [len(x) for x in lists])
                place = np.asarray(flat.field("place")).astype(np.int64)
                context = _contexts(found, place + found.first[text], seed, reach)
                ends = np.arange(len(place) + 1, dtype=np.int32) * (8 * reach)
                rows = pa.array(text + found.rows.start)
                yield pa.RecordBatch.from_arrays(
                    [
                        flat.field("start"), flat.field("parts"), batch["row"].take(rows), batch["doc_id"].take(rows),
                        flat.field("place"),
                        pa.Array.from_buffers(pa.binary(), len(place), [None, pa.py_buffer(ends), pa.py_buffer(context.tobytes())]),
                    ],
                    ["start", "parts", "row", "doc_id", "place", "context"],
                )

    def readings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = np.asarray(batch["start"]).view(np.uint64)
            for back, (at, key) in enumerate(_sort_keys(start, _matrix(batch["context"], reach))):
                taken = batch.select(["group", "n", "low", "high"]).take(pa.array(at))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key.view(np.int64)), pa.array(np.full(len(at), back, np.int32)), *taken.columns],
                    ["key", "back", "group", "n", "low", "high"],
                )

    starts = stored(docs.mapInArrow(suffixes, "start long, row long, place int"))
    repeated = starts.groupBy("start").agg(F.count("*").alias("n")).where("n > 1")
    kept = starts.join(repeated, "start").withColumn("parts", F.ceil(F.col("n") / many).cast("int"))
    places = kept.groupBy("row").agg(F.collect_set(F.struct("start", "place", "parts")).alias("places"))
    found = stored(
        docs.join(places, "row").select("row", "doc_id", "text", "places")
        .mapInArrow(surroundings, "start long, parts int, row long, doc_id long, place int, context binary")
    )
    few = found.where("parts = 1")
    buckets = few.count() // (10 * many) + 1
    extended = few.groupBy(F.pmod("start", F.lit(buckets)).alias("bucket")).applyInArrow(
        lambda table: _compare(table, reach), "row long, doc_id long, place int, least int, most int, other_doc_id long"
    )

    # Frequent minimisers: one row for all suffixes with equal surroundings.
    frequent = found.where("parts > 1").withColumn("group", F.xxhash64("start", "context"))
    groups = frequent.groupBy("group", "start", "context").agg(
        F.count("*").alias("n"), F.min("doc_id").alias("low"), F.max("doc_id").alias("high")
    )
    read = stored(groups.mapInArrow(readings, "key long, back int, group long, n long, low long, high long"))
    alike = read.groupBy("key").agg(F.sum("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high"))
    # One row per key on this side, so a frequent key can be split on the other while the query runs.
    agreed = read.select("key", "back", "group").join(alike.where("n > 1").drop("n"), "key").groupBy("group").agg(
        F.min("back").alias("least"), F.max("back").alias("most"), F.max_by(F.struct("low", "high"), "back").alias("ends")
    )
    agreed = frequent.select("group", "row", "doc_id", "place").join(agreed, "group").select(
        "row", "doc_id", "place", "least", "most",
        F.when(F.col("ends.low") == F.col("doc_id"), F.col("ends.high")).otherwise(F.col("ends.low")).alias("other_doc_id"),
    )
    spans = extended.unionByName(agreed).select(
        "row", "doc_id", (F.col("place") - F.col("most")).cast("long").alias("begin"),
        (F.col("place") - F.col("least") + least_words).cast("long").alias("end"), "other_doc_id",
    )
    # Merge overlapping spans of each document.
    before = Window.partitionBy("row").orderBy("begin", "end")
    reached = F.max("end").over(before.rowsBetween(Window.unboundedPreceding, -1))
    opened = spans.withColumn("opens", F.coalesce(F.col("begin") > reached, F.lit(True)).cast("int"))
    numbered = opened.withColumn("span", F.sum("opens").over(before.rowsBetween(Window.unboundedPreceding, 0)))
    merged = numbered.groupBy("row", "doc_id", "span").agg(
        F.min("begin").alias("begin"), F.max("end").alias("end"), F.min("other_doc_id").alias("other_doc_id")
    )
    ids = [F.nullif(F.col(c), F.lit(UNNAMED)).alias(c) for c in ("doc_id", "other_doc_id")]
    return merged.select(ids[0], "begin", "end", (F.col("end") - F.col("begin")).alias("n_words"), ids[1])
