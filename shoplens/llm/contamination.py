"""Find and remove benchmark passages with an FM-index per training shard.

Every task indexes its texts in shards of bounded size: the suffixes of the
shard's words are sorted, the words before them (the Burrows-Wheeler
transform) are kept in a wavelet matrix, and some suffix positions are
sampled. All benchmark windows are then searched backwards at once by ranks in
the matrix; what is found is located by walking to a sampled position, and the
located windows are merged into spans.

Only stretches of text that can hold a window enter an index: runs whose
adjacent word pairs all occur in windows. This leaves out no occurrence and
keeps an index far smaller than its texts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoplens.llm.storage import stored
from shoplens.llm.words import ALPHANUMERIC, U64, mixed, words

# Every so many positions of a run have their place stored in the index.
SAMPLE = 8
PAIR = U64(0x9E3779B97F4A7C15)


class WaveletMatrix:
    """A sequence of small integers that answers how often a symbol occurs before a place."""

    def __init__(self, symbols: np.ndarray, most: int) -> None:
        self.bits = max(1, int(most).bit_length())
        self.ones: list[np.ndarray] = []
        self.zeros: list[int] = []
        self.symbols = symbols
        level = symbols
        for shift in range(self.bits - 1, -1, -1):
            bit = (level >> shift) & 1
            ones = np.zeros(len(level) + 1, np.int32)
            np.cumsum(bit, out=ones[1:])
            self.ones.append(ones)
            self.zeros.append(len(level) - int(ones[-1]))
            level = np.concatenate([level[bit == 0], level[bit == 1]])

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Occurrences of each ``symbol`` before each ``end``."""
        low = np.zeros_like(end)
        for ones, zeros, shift in zip(self.ones, self.zeros, range(self.bits - 1, -1, -1), strict=True):
            up = ((symbol >> shift) & 1).astype(bool)
            low = np.where(up, zeros + ones[low], low - ones[low])
            end = np.where(up, zeros + ones[end], end - ones[end])
        return end - low


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Suffixes in order, by prefix doubling; symbol 0 ends a run, earlier ends sort first."""
    n = len(symbols)
    ends = symbols == 0
    rank = np.where(ends, np.cumsum(ends) - 1, symbols + int(ends.sum())).astype(np.int64)
    width = 1
    while True:
        after = np.zeros(n, np.int64)
        after[: n - width] = rank[width:] + 1 if width < n else 0
        key = rank * (max(int(rank.max()), n) + 2) + after
        order = np.argsort(key, kind="stable")
        step = np.empty(n, np.int64)
        step[0] = 0
        step[1:] = key[order][1:] != key[order][:-1]
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(step)
        width *= 2
        if width >= n or rank[order[-1]] == n - 1:
            return order


class FMIndex:
    """Full-text index of runs of words, each run ended by symbol 0."""

    def __init__(self, symbols: np.ndarray, most: int) -> None:
        order = suffix_order(symbols)
        before = symbols[order - 1]
        self.matrix = WaveletMatrix(before, most)
        self.counts = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=most + 1))])
        # Run starts are always sampled, so no walk leaves its run.
        known = (order % SAMPLE == 0) | (before == 0)
        self.position = np.where(known, order, -1)

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix interval of each pattern (rows, padded with 0 at the left), found backwards."""
        n = len(self.position)
        low, high = np.zeros(len(patterns), np.int64), np.full(len(patterns), n, np.int64)
        for column in range(patterns.shape[1] - 1, -1, -1):
            live = np.flatnonzero((patterns[:, column] > 0) & (low < high))
            if len(live):
                symbol = patterns[live, column]
                low[live] = self.counts[symbol] + self.matrix.rank(symbol, low[live])
                high[live] = self.counts[symbol] + self.matrix.rank(symbol, high[live])
        return low, high

    def locate(self, row: np.ndarray) -> np.ndarray:
        """Text position of each suffix in ``row``, walking back to a sampled one."""
        row, steps = row.copy(), np.zeros(len(row), np.int64)
        left = np.flatnonzero(self.position[row] < 0)
        while len(left):
            symbol = self.matrix.symbols[row[left]]
            row[left] = self.counts[symbol] + self.matrix.rank(symbol, row[left])
            steps[left] += 1
            left = left[self.position[row[left]] < 0]
        return self.position[row] + steps


@dataclass(frozen=True)
class Phrases:
    """Distinct windows of the benchmark and the items each belongs to."""

    vocabulary: np.ndarray
    windows: np.ndarray
    lengths: np.ndarray
    items_first: np.ndarray
    items: np.ndarray
    pairs: np.ndarray
    pair_least: np.ndarray
    singles: np.ndarray

    @classmethod
    def of(cls, items: Sequence[tuple[int, np.ndarray]], size: int) -> Phrases:
        """Cut items, given as (number, word hashes), into windows of ``size`` words."""
        words_of = [h for _, h in items]
        vocabulary = np.unique(np.concatenate([*words_of, np.zeros(0, np.uint64)]))
        rows, owners = [], []
        for number, item in items:
            ids = np.searchsorted(vocabulary, item) + 1
            if 0 < len(ids) < size:
                ids = np.concatenate([np.zeros(size - len(ids), np.int64), ids])
            if len(ids):
                cut = np.lib.stride_tricks.sliding_window_view(ids, size)
                rows.append(cut)
                owners.append(np.full(len(cut), number))
        if not rows:
            none = np.zeros(0, np.int64)
            return cls(vocabulary, np.zeros((0, size), np.int64), none, np.zeros(1, np.int64), none, none.astype(U64), none, none)
        owner = np.concatenate(owners)
        windows, at = np.unique(np.concatenate(rows), axis=0, return_inverse=True)
        both = np.unique(np.stack([at.ravel(), owner], axis=1), axis=0)
        lengths = (windows > 0).sum(axis=1)
        left, right = windows[:, :-1].ravel(), windows[:, 1:].ravel()
        keys = cls.pair(left, right)[left > 0]
        least = np.repeat(lengths, windows.shape[1] - 1)[left > 0]
        order = np.lexsort((least, keys))
        pairs, first = np.unique(keys[order], return_index=True)
        return cls(
            vocabulary, windows, lengths, np.searchsorted(both[:, 0], np.arange(len(windows) + 1)), both[:, 1],
            pairs, least[order][first], windows[lengths == 1, -1],
        )

    @staticmethod
    def pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return mixed(left.astype(U64) * PAIR + right.astype(U64))


def _lookup(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Place of each value in the sorted ``known``, or -1."""
    if not len(known):
        return np.full(len(values), -1)
    at = np.minimum(np.searchsorted(known, values), len(known) - 1)
    return np.where(known[at] == values, at, -1)


def _stretches(symbol: np.ndarray, owner: np.ndarray, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of all runs of words that can hold a window."""
    if len(symbol) == 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    both = np.flatnonzero((symbol[:-1] > 0) & (symbol[1:] > 0) & (owner[:-1] == owner[1:]))
    at = _lookup(Phrases.pair(symbol[both], symbol[both + 1]), phrases.pairs)
    both, at = both[at >= 0], at[at >= 0]
    breaks = np.flatnonzero(np.diff(both) != 1) + 1
    first = np.concatenate([[0], breaks]).astype(np.int64) if len(both) else np.zeros(0, np.int64)
    last = np.concatenate([breaks, [len(both)]]) - 1 if len(both) else np.zeros(0, np.int64)
    begin, end = both[first], both[last] + 2
    need = np.minimum.reduceat(phrases.pair_least[at], first) if len(both) else first
    begin, end = begin[end - begin >= need], end[end - begin >= need]
    if len(phrases.singles):
        # Windows of one word: each such word outside the runs is a run of its own.
        inside = np.zeros(len(symbol) + 1, np.int64)
        np.add.at(inside, begin, 1)
        np.add.at(inside, end, -1)
        alone = np.flatnonzero(np.isin(symbol, phrases.singles) & (np.cumsum(inside)[:-1] == 0))
        begin, end = np.concatenate([begin, alone]), np.concatenate([end, alone + 1])
        order = np.argsort(begin)
        begin, end = begin[order], end[order]
    return begin, end


def occurrences(hashed: np.ndarray, owner: np.ndarray, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """(word position, window) of all occurrences in a shard of texts."""
    symbol = _lookup(hashed, phrases.vocabulary) + 1
    begin, end = _stretches(symbol, owner, phrases)
    none = np.zeros(0, np.int64)
    if not len(begin):
        return none, none
    size = end - begin + 1
    run = np.repeat(np.arange(len(begin)), size)
    first = np.cumsum(size) - size
    place = begin[run] + np.arange(len(run)) - first[run]
    ends = first + size - 1
    text = symbol[np.minimum(place, len(symbol) - 1)].copy()
    text[ends] = 0
    index = FMIndex(text, len(phrases.vocabulary))
    low, high = index.search(phrases.windows)
    found = np.maximum(high - low, 0)
    window = np.repeat(np.arange(len(found)), found)
    row = np.repeat(low - (np.cumsum(found) - found), found) + np.arange(len(window))
    return place[index.locate(row)], window


def _search(texts: pa.Array, phrases: Phrases) -> tuple[list, list, np.ndarray]:
    """Hit spans as [begin, end, begin, ...], item numbers, and word count per text."""
    spans: list[np.ndarray] = []
    items: list[np.ndarray] = []
    counts: list[np.ndarray] = []
    for found in words(texts, ALPHANUMERIC):
        n = len(found.text_at) - 1
        owner = found.owner()
        at, window = occurrences(found.hash, owner, phrases)
        cover = np.zeros(len(found.hash) + 1, np.int64)
        np.add.at(cover, at, 1)
        np.add.at(cover, at + phrases.lengths[window], -1)
        hit = np.cumsum(cover)[:-1] > 0
        change = np.ones(len(hit) + 1, bool)
        change[1:-1] = (hit[1:] != hit[:-1]) | (owner[1:] != owner[:-1])
        edges = np.flatnonzero(change)
        begin, end = edges[:-1], edges[1:]
        begin, end = (begin[hit[begin]], end[hit[begin]]) if len(hit) else (begin, end)
        first = found.first
        text = np.searchsorted(first, begin, side="right") - 1
        pairs = np.stack([begin - first[text], end - first[text]], axis=1)
        cut = np.searchsorted(text, np.arange(n + 1))
        spans += [pairs[a:b].ravel() for a, b in zip(cut[:-1], cut[1:], strict=True)]
        number = phrases.items_first[window + 1] - phrases.items_first[window]
        spot = np.repeat(phrases.items_first[window] - (np.cumsum(number) - number), number)
        item = phrases.items[spot + np.arange(len(spot))]
        both = np.unique(np.stack([np.repeat(owner[at], number), item], axis=1), axis=0)
        cut = np.searchsorted(both[:, 0], np.arange(n + 1))
        items += [both[a:b, 1] for a, b in zip(cut[:-1], cut[1:], strict=True)]
        counts.append(found.counts())
    return spans, items, np.concatenate([*counts, np.zeros(0, np.int64)])


RESULT = "n_words long, n_hit long, items array<string>, spans array<struct<begin: long, end: long>>"


def _add_search(docs: DataFrame, phrases: Phrases, names: Sequence[str], text_col: str, result: str) -> DataFrame:
    """Search all texts for ``phrases``, adding to what earlier searches found."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((phrases, list(names)))
    columns = [c for c in docs.columns if c != result]
    schema = docs.select(*[F.col(f"`{c}`") for c in columns]).schema.add(result, StructType.fromDDL(RESULT))
    spans_type = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, ids = shared.value
        for batch in batches:
            spans, items, counts = _search(batch[text_col], known)
            named = [[ids[i] for i in row if i >= 0] for row in items]
            if result in batch.schema.names:
                earlier = batch[result].to_pylist()
                named = [sorted({*a, *b["items"]}) for a, b in zip(named, earlier, strict=True)]
                spans = [_merged(a, b["spans"]) for a, b in zip(spans, earlier, strict=True)]
            first = np.cumsum([0, *(len(s) // 2 for s in spans)])
            flat = np.concatenate([*spans, np.zeros(0, np.int64)]).astype(np.int64).reshape(-1, 2)
            total = np.concatenate([[0], np.cumsum(flat[:, 1] - flat[:, 0])])
            pairs = pa.StructArray.from_arrays([pa.array(flat[:, 0]), pa.array(flat[:, 1])], ["begin", "end"])
            found = pa.StructArray.from_arrays(
                [
                    pa.array(counts),
                    pa.array(total[first[1:]] - total[first[:-1]]),
                    pa.array(named, pa.list_(pa.string())),
                    pa.ListArray.from_arrays(pa.array(first, pa.int32()), pairs).cast(spans_type),
                ],
                ["n_words", "n_hit", "items", "spans"],
            )
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in columns), found], [*columns, result])

    return docs.mapInArrow(search, schema)


def _merged(one: np.ndarray, others: Sequence[dict]) -> np.ndarray:
    """Union of spans [begin, end, ...] with spans given as begin and end."""
    spans = sorted([*map(tuple, one.reshape(-1, 2).tolist()), *((s["begin"], s["end"]) for s in others)])
    out: list[list[int]] = []
    for begin, end in spans:
        if out and begin <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([begin, end])
    return np.array(out, np.int64).ravel()


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    text_col: str = "text",
    item_col: str = "item_id",
    result: str = "contamination",
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """Add to each text the benchmark items of which it holds a window.

    Words are runs of letters, digits and non-ASCII characters, without regard
    to the case of A-Z. A window is ``window`` consecutive words of an item, or
    the whole of a shorter item. The struct ``result`` holds n_words, n_hit
    (words inside any occurrence), items (their ids as strings, sorted) and
    spans (merged, as word positions, end exclusive).

    The benchmark is searched in blocks of about ``block_bytes`` of text, so
    what a task holds is bounded however large it grows; each block passes over
    all texts. NULL texts and items have no words. Items with a NULL id count
    towards hits but are not named. An empty benchmark finds nothing. An
    existing column named like ``result`` is replaced.
    """
    columns = [F.col(f"`{c}`") for c in docs.columns if c.lower() != result.lower()]
    docs = docs.select(*columns)
    items = benchmark.where(F.col("text").isNotNull()).select(F.col(item_col).cast("string").alias("id"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    items = items.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(blocks)))
    for block in range(blocks):
        # One block has a bounded size and is what every task needs whole.
        held = items.where(F.col("block") == block).toArrow()
        ids = held["id"].to_pylist()
        names = sorted({x for x in ids if x is not None})
        number = {x: i for i, x in enumerate(names)}
        cut = [
            (number.get(ids[found.rows.start + i], -1), found.hash[a:b])
            for found in (words(held["text"], ALPHANUMERIC) if ids else ())
            for i, (a, b) in enumerate(zip(found.first[:-1], found.first[1:], strict=True))
        ]
        docs = _add_search(docs, Phrases.of(cut, window), names, text_col, result)
        if block + 1 < blocks:
            docs = stored(docs)
    return docs


def is_contaminated(result: str = "contamination", share: int = 20) -> Column:
    """Whether hits make up at least one in ``share`` of a text's words."""
    found = F.col(result)
    return (found["n_hit"] > 0) & (share * found["n_hit"] >= found["n_words"])


def without_spans(text: Column, spans: Column) -> Column:
    """The text without the words of ``spans``; what stands between words stays.

    For texts that are to be kept but cleaned of benchmark passages.
    """
    word = "[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+"
    parts = F.split(text, f"(?<={word[:-1]})(?!{word[:-1]})")
    kept = F.transform(
        parts,
        lambda part, i: F.when(
            F.exists(spans, lambda s: (i >= s["begin"]) & (i < s["end"])), F.regexp_replace(part, word, "")
        ).otherwise(part),
    )
    return F.array_join(kept, "")
