"""Exact Jaccard links between documents with a token-group matrix.

A document is the set of its word shingles. Documents with equal sets count
once. Linked sets differ in few shingles, so if the shingles are dealt to one
part more than may differ, a linked pair agrees on a whole part: sets meet in
a bucket per agreed part. Every set is first checked against one set of each
of its buckets, which joins most copies to groups of similar documents.

What remains open goes through the matrix: it stores the union of each
group's shingles as one row of bits (and those that all members share),
bounds how near a document can be to any member, and only groups that pass
are opened and compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shoplens.llm.components import connected_components
from shoplens.llm.storage import join_stored, stored
from shoplens.llm.words import SPACED, U64, mixed, shingles, words

# Words of 64 bits in a row of the matrix.
ROW_WORDS = 16
# Sets of more shingles fill such a row; they have a long row besides.
LONG_SET = ROW_WORDS * 32
# Each bucket compares its sets with one of them, chosen by one of this many orders.
PIVOT_ORDERS = 8
# Sets that a task remembers as sent already; more only cost repeated rows.
REMEMBERED = 1 << 18


class Parts:
    """Into how many parts sets of each size are cut.

    Sizes form classes so wide that the sizes of a linked pair lie in one class
    or two adjacent ones. A pair is cut by the class of its larger set.
    """

    def __init__(self, top: int, bottom: int) -> None:
        self.top, self.bottom = top, bottom
        self.lowest = [1]
        self.edges: dict[int, np.ndarray] = {}

    def of(self, size: int) -> int:
        """Class of sets of this size."""
        while self.lowest[-1] <= size:
            self.lowest.append(self.lowest[-1] * self.bottom // self.top + 1)
        return int(np.searchsorted(self.lowest, size, side="right")) - 1

    def most_apart(self, kind: int) -> int:
        """Shingles in which a linked pair of this class may differ."""
        largest = self.lowest[kind] * self.bottom // self.top
        return 2 * largest * (self.bottom - self.top) // (self.bottom + self.top)

    def bounds(self, kind: int) -> np.ndarray:
        """Hash values at which the parts begin."""
        if kind not in self.edges:
            # A few spare parts make up for those that chance leaves empty.
            parts = self.most_apart(kind) * 9 // 8 + 1
            self.edges[kind] = np.array([i * (1 << 64) // parts for i in range(parts)], dtype=np.uint64)
        return self.edges[kind]

    def buckets(self, tokens: np.ndarray) -> np.ndarray:
        """Bucket of each part of a set of sorted shingles."""
        own = self.of(len(tokens))
        self.of(self.lowest[own] * self.bottom // self.top + 1)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(tokens)])
        found = []
        for kind in (own, own + 1):
            apart = self.most_apart(kind)
            if apart == 0:
                continue  # only equal sets are linked
            cut = np.append(np.searchsorted(tokens, self.bounds(kind)), len(tokens))
            bucket = mixed(sums[cut[1:]] - sums[cut[:-1]] + mixed(np.arange(len(cut) - 1, dtype=np.uint64) + U64(kind << 32)))
            filled = cut[1:] > cut[:-1]
            # With more filled parts than may differ, one of them agrees.
            found.append(bucket[filled] if filled.sum() > apart else bucket)
        return np.concatenate(found) if found else np.zeros(0, np.uint64)


def _sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Distinct shingles of each text, sorted."""
    for found in words(texts, SPACED):
        hashed, first = shingles(found, size)
        for a, b in zip(first[:-1], first[1:], strict=True):
            yield np.unique(hashed[a:b])


def _name(tokens: np.ndarray) -> int:
    """A 64-bit name of a set."""
    return int(mixed(np.array([tokens.sum(dtype=np.uint64) + U64(len(tokens))]))[0].astype(np.int64))


def row_of_bits(tokens: np.ndarray, row_words: int = ROW_WORDS) -> np.ndarray:
    """The set as a row of the matrix; ``row_words`` is a power of two."""
    bits = np.zeros(row_words * 64, bool)
    bits[(tokens & U64(row_words * 64 - 1)).astype(np.int64)] = True
    return np.packbits(bits).view(np.int64)


def long_row(tokens: np.ndarray) -> np.ndarray | None:
    """A row of two to four bits per shingle for a set too large for the matrix."""
    if len(tokens) <= LONG_SET:
        return None
    return row_of_bits(tokens, 1 << (2 * len(tokens) - 1).bit_length() - 6)


def _folded(row: str, other: str) -> Column:
    """A long row, halved where the other is half as long.

    Sizes of a pair that may link differ by less than half, so one fold is enough.
    """
    half = F.array_size(other)
    halves = F.zip_with(F.slice(row, 1, half), F.slice(row, half + 1, half), lambda x, y: x.bitwiseOR(y))
    return F.when(F.array_size(row) > half, halves).otherwise(F.col(row))


def _long_rows_differ() -> Column:
    """Bits in which the long rows of a pair differ, 0 where a set has none."""
    differing = F.zip_with(
        _folded("long_a", "long_b"), _folded("long_b", "long_a"), lambda x, y: F.bit_count(x.bitwiseXOR(y))
    )
    return F.coalesce(F.aggregate(differing, F.lit(0), lambda total, x: total + x), F.lit(0))


def _absent(held: str, group: str) -> Column:
    """Bits of one row that another lacks: no more than the shingles it lacks."""
    total = F.lit(0)
    for i in range(ROW_WORDS):
        total = total + F.bit_count(F.col(f"{held}.b{i}").bitwiseAND(F.bitwise_not(F.col(f"{group}.b{i}"))))
    return total


def link_similar(
    docs: DataFrame,
    shingle: int = 4,
    least: tuple[int, int] = (85, 100),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group documents that are linked, directly or through others.

    Two documents are linked when the Jaccard similarity of their distinct
    ``shingle``-word shingles is ``least`` (a fraction) or more. Words lie
    between white space; A-Z count as a-z. A text with fewer words has its
    whole sequence as one shingle. Texts without words, and NULL texts, are
    linked with nothing.

    Returns (doc_id, n_shingles, component_id), one row per row of ``docs``;
    ``component_id`` is the smallest id of the group. No link is missed: the
    filters only skip pairs that cannot reach the similarity. An empty table
    gives an empty one; other columns are ignored.
    """
    top, bottom = least
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    bits = [f"b{i}" for i in range(ROW_WORDS)]

    def names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(len(s), _name(s), row_of_bits(s), long_row(s)) for s in _sets(batch["text"], shingle)]
            size, name, row, long = zip(*found, strict=True) if found else ((), (), (), ())
            columns = np.array(row, np.int64).reshape(-1, ROW_WORDS).T.copy()
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(size, pa.int64()), pa.array(name, pa.int64()), *map(pa.array, columns), pa.array(long, pa.list_(pa.int64()))],
                ["id", "n", "set", *bits, "long"],
            )

    def buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, sent = Parts(top, bottom), set()
        for batch in batches:
            found, owner = [], []
            for tokens in _sets(batch["text"], shingle):
                name = _name(tokens)
                if len(tokens) and name not in sent:
                    sent = set() if len(sent) >= REMEMBERED else sent
                    sent.add(name)
                    found.append(parts.buckets(tokens))
                    owner.append(np.full(len(found[-1]), name))
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(found).view(np.int64)), pa.array(np.concatenate(owner))], ["bucket", "set"]
                )

    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = zip(batch["set"].to_pylist(), _sets(batch["text"], shingle), strict=True)
            kept = [(name, tokens.view(np.int64)) for name, tokens in found if _name(tokens) == name]
            yield pa.RecordBatch.from_arrays(
                [pa.array([n for n, _ in kept], pa.int64()), pa.array([t for _, t in kept], pa.list_(pa.int64()))],
                ["set", "tokens"],
            )

    rows = stored(docs.mapInArrow(names, f"id long, n long, set long, {', '.join(f'{b} long' for b in bits)}, long array<long>"))
    # Buckets that hold different sets, each with one set as pivot. The orders differ
    # by bucket, so a set that is not near one pivot is likely near another.
    whole = Window.partitionBy("bucket")
    order = F.xxhash64("set", F.pmod("bucket", F.lit(PIVOT_ORDERS)))
    shared = stored(
        docs.mapInArrow(buckets, "bucket long, set long")
        .select(
            "*", F.min_by("set", order).over(whole).alias("pivot"),
            F.min("set").over(whole).alias("low"), F.max("set").over(whole).alias("high"),
        )
        .where("low <> high")
        .drop("low", "high")
    )
    matrix = stored(
        rows.join(shared.select("set").distinct(), "set")
        .groupBy("set")
        .agg(F.min("id").alias("id"), F.first("n").alias("n"), F.first("long").alias("long"), *[F.first(b).alias(b) for b in bits])
        .select("set", "id", "n", F.struct(*bits).alias("row"), "long")
    )

    def linked(pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) that reach the similarity; only texts that may are read again."""
        able = stored(pairs.where(may_link(top, bottom)).select("a", "id_a", "b", "id_b").distinct())
        ends = [able.select(F.col(x).alias("set"), F.col(f"id_{x}").alias("id")) for x in "ab"]
        chosen = stored(ends[0].unionByName(ends[1]).distinct())
        sets = stored(join_stored(docs, chosen, "id").mapInArrow(contents, "set long, tokens array<long>")).dropDuplicates(["set"])
        one = sets.select(F.col("set").alias("a"), F.col("tokens").alias("one"))
        other = sets.select(F.col("set").alias("b"), F.col("tokens").alias("other"))
        common = F.size(F.array_intersect("one", "other"))
        near = bottom * common >= top * (F.size("one") + F.size("other") - common)
        return stored(able.select("a", "b").join(one, "a").join(other, "b").where(near).select("a", "b"))

    a, b = (matrix.select(*[F.col(c).alias(x if c == "set" else f"{c}_{x}") for c in matrix.columns]) for x in "ab")
    met = shared.where("set <> pivot").select(F.col("set").alias("a"), F.col("pivot").alias("b")).distinct()
    first = linked(met.join(a, "a").join(b, "b"))
    groups = stored(connected_components(first))
    second = linked(open_pairs(shared, matrix, groups, top, bottom))
    roots = connected_components(first.unionByName(second))

    smallest = rows.where("n > 0").groupBy("set").agg(F.min("id").alias("least"), F.count("*").alias("copies"))
    member = smallest.join(roots.withColumnRenamed("node", "set"), "set", "left")
    heads = member.where("root is not null").groupBy("root").agg(F.min("least").alias("head"))
    named = member.join(heads, "root", "left").where("copies > 1 or root is not null")
    named = named.select("set", F.coalesce("head", "least").alias("component"))
    return rows.join(named, "set", "left").select(
        F.col("id").alias("doc_id"),
        F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.coalesce("component", "id")).otherwise(F.col("id")).alias("component_id"),
    )


def may_link(top: int, bottom: int) -> Column:
    """Whether sizes and rows of bits allow two sets the similarity."""
    apart = F.floor((F.col("n_a") + F.col("n_b")) * (bottom - top) / (bottom + top))
    return (
        (F.col("n_a") * bottom >= F.col("n_b") * top)
        & (F.col("n_b") * bottom >= F.col("n_a") * top)
        & (_absent("row_a", "row_b") + _absent("row_b", "row_a") <= apart)
        & (_long_rows_differ() <= apart)
    )


def open_pairs(shared: DataFrame, matrix: DataFrame, groups: DataFrame, top: int, bottom: int) -> DataFrame:
    """Pairs still to compare: sets that met in a bucket but lie in different groups.

    A set alone is a group of one.
    """
    matrix = matrix.join(groups.withColumnRenamed("node", "set"), "set", "left")
    matrix = matrix.withColumn("group", F.coalesce("root", "set")).drop("root")
    matrix = stored(matrix.join(matrix.groupBy("group").agg(F.count("*").alias("members")), "group"))
    placed = shared.select("bucket", "set").distinct().join(matrix.select("set", "group"), "set")
    split = (
        placed.groupBy("bucket")
        .agg(F.min("group").alias("low"), F.max("group").alias("high"), F.count("*").alias("n"))
        .where("low <> high and n > 2")
        .select("bucket")
    )
    open_buckets = stored(placed.join(split, "bucket"))
    # A group's row in the matrix: shingles of any member, and those of every member.
    bits = [f"b{i}" for i in range(ROW_WORDS)]
    bounds = matrix.groupBy(F.col("group").alias("other")).agg(
        F.min("n").alias("least"), F.max("n").alias("most"), F.count("*").alias("others"),
        *[F.bit_or(f"row.{b}").alias(f"any_{b}") for b in bits], *[F.bit_and(f"row.{b}").alias(f"all_{b}") for b in bits],
    )
    union, core = (F.struct(*[F.col(f"{kind}_{b}").alias(b) for b in bits]).alias(kind) for kind in ("any", "all"))
    bounds = bounds.select("other", "others", "least", "most", union, core)
    offered = open_buckets.select("bucket", F.col("group").alias("other")).distinct().join(bounds, "other")
    asking = open_buckets.join(matrix.select("set", "n", "row", "members"), "set")
    most_apart = F.floor((F.col("n") + F.least("most", F.col("n") * bottom / top)) * (bottom - top) / (bottom + top))
    # Each pair of groups is asked from one side only, the one with fewer members.
    able = asking.join(offered, "bucket").where(
        (F.struct("members", "group") < F.struct("others", "other"))
        & (F.col("most") * bottom >= F.col("n") * top)
        & (F.col("n") * bottom >= F.col("least") * top)
        & (_absent("row", "any") + _absent("all", "row") <= most_apart)
    )
    able = able.select(F.col("set").alias("a"), "other").distinct()
    one = matrix.select(F.col("set").alias("a"), F.col("id").alias("id_a"), F.col("n").alias("n_a"), F.col("row").alias("row_a"), F.col("long").alias("long_a"))
    inside = matrix.select(
        F.col("set").alias("b"), F.col("id").alias("id_b"), F.col("n").alias("n_b"), F.col("row").alias("row_b"),
        F.col("long").alias("long_b"), F.col("group").alias("other"),
    )
    return able.join(one, "a").join(inside, "other")
