"""Nearest vectors by inner product, found through rotated binary codes.

Vectors are turned into codes of several learned rotations (the signs of the
rotated components), held as 64-bit substrings. How far apart two codes lie
tells the angle of their vectors, so with its length every row has a Hamming
radius of its own: beyond it, the row can hardly reach the scores already
found. All codes within that radius are retrieved, however many they are, and
ranked by the original vectors in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shoplens.llm.storage import stored

# Code words compared at once: bounds a task's memory.
CELLS = 1 << 21
# Pairs of vectors, and steps of their cosine, from which radii are learned.
PAIRS, STEPS = 1000, 2048


def usable(vector: Column) -> Column:
    """Whether a vector is not NULL, has finite components only, and is not zero."""
    bad = F.exists(
        vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    )
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(column: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    """Rows of an Arrow list column, all of ``size`` components, as doubles."""
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    return np.asarray(column.flatten().cast(pa.float64())).reshape(-1, size)


def learn_rotations(sample: np.ndarray, count: int, steps: int = 15, seed: int = 0) -> np.ndarray:
    """Rotations that bring the sample near the corners of a cube, side by side.

    Each starts from a random rotation and alternates between taking signs and
    turning the sample towards them.
    """
    size = sample.shape[1]
    random = np.random.default_rng(seed)
    unit = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    found = []
    for _ in range(count):
        rotation, _ = np.linalg.qr(random.standard_normal((size, size)))
        for _ in range(steps if len(unit) >= size else 0):
            left, _, right = np.linalg.svd(unit.T @ np.sign(unit @ rotation))
            rotation = left @ right
        found.append(rotation)
    return np.concatenate(found, axis=1)


def codes(vectors: np.ndarray, rotations: np.ndarray) -> np.ndarray:
    """Binary codes as rows of 64-bit words, each a substring."""
    bits = np.packbits(vectors @ rotations > 0, axis=1)
    pad = -bits.shape[1] % 8
    return np.pad(bits, ((0, 0), (0, pad))).copy().view(np.uint64)


def distances(cosines: np.ndarray, sample: np.ndarray, rotations: np.ndarray, sure: float, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Mean distance of the codes at each of ``cosines``, and the one that a share of ``sure`` stays within.

    Measured on pairs made from the sample: a vector, turned towards another
    one until the two have the wanted cosine.
    """
    random = np.random.default_rng(seed)
    unit = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    one = unit[random.integers(len(unit), size=PAIRS)]
    aside = unit[random.integers(len(unit), size=PAIRS)] + 1e-3 * random.standard_normal(one.shape)
    aside -= (aside * one).sum(axis=1, keepdims=True) * one
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-300)
    own = codes(one, rotations)
    apart = np.stack(
        [np.bitwise_count(own ^ codes(c * one + np.sqrt(1 - c * c) * aside, rotations)).sum(axis=1) for c in cosines]
    )
    return apart.mean(axis=1), np.quantile(apart, sure, axis=1)


class Radii:
    """What the distance of two codes tells about the cosine of their vectors."""

    def __init__(self, sample: np.ndarray, rotations: np.ndarray, sure: float) -> None:
        grid, fine = np.linspace(-1, 1, 33), np.linspace(-1, 1, STEPS + 1)
        mean, most = distances(grid, sample, rotations, sure)
        bits = rotations.shape[1]
        # Two bits more, as equal vectors may differ in components next to zero.
        self.most = np.ceil(np.interp(fine, grid, most) + 2).astype(np.int16)
        self.most[0] = bits
        self.cosine = np.interp(np.arange(bits + 1), mean[::-1], grid[::-1])

    def of(self, least: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Radius of each row (of these ``lengths``) for queries that need a score of ``least`` times their own length.

        Codes of all vectors with the cosine this takes, or a greater one, lie within it. It is -1 where no vector can.
        """
        place = np.nan_to_num(least, nan=-np.inf, neginf=-np.inf)[:, None] * (STEPS / 2 / np.clip(lengths, 1e-150, 1e150))
        place += STEPS / 2
        out = place > STEPS * (1 + 1e-9)
        found = self.most[np.clip(place, 0, STEPS, out=place).astype(np.int16)]
        found[out] = -1
        return found


def products(left: np.ndarray, right: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of rows ``a`` of ``left`` with rows ``b`` of ``right``, a bounded number at once."""
    found = np.empty(len(a))
    for i in range(0, len(a), 65536):
        found[i : i + 65536] = (left[a[i : i + 65536]] * right[b[i : i + 65536]]).sum(axis=1)
    return found


def within(
    wanted: np.ndarray, wanted_codes: np.ndarray, asking: np.ndarray, own: np.ndarray, own_codes: np.ndarray, ids: np.ndarray, k: int, radii: Radii
) -> tuple[np.ndarray, np.ndarray]:
    """(query, row) of all rows whose codes lie within their radius of the query's.

    The most promising rows are scored first. Their ``k``-th score is what any
    other row must reach, which gives its least cosine and thereby its radius.
    """
    total = np.zeros((len(wanted), len(own)), np.int16)
    for part in range(own_codes.shape[1]):
        total += np.bitwise_count(wanted_codes[:, part, None] ^ own_codes[None, :, part])
    lengths, asked = np.linalg.norm(own, axis=1), np.linalg.norm(wanted, axis=1)
    tried = min(4 * k + 1, len(own))
    first = np.argpartition(-(radii.cosine[total] * lengths), tried - 1, axis=1)[:, :tried]
    score = products(wanted, own, np.repeat(np.arange(len(wanted)), tried), first.ravel()).reshape(first.shape)
    score[asking[:, None] == ids[first]] = -np.inf
    least = np.partition(score, -k, axis=1)[:, -k] if tried >= k else np.full(len(wanted), -np.inf)
    near = total <= radii.of(least / asked, lengths)
    # What was scored stays, whatever its code says.
    np.put_along_axis(near, first, score >= least[:, None], axis=1)
    near &= asking[:, None] != ids
    if np.count_nonzero(near) > near.size // 50:
        # One matrix product scores so many rows faster than fetching each; its rounding may differ in the last digits.
        near &= wanted @ own.T >= (least - 1e-9 * np.abs(least) - 1e-12 * asked * lengths.max())[:, None]
    return np.nonzero(near)


def nearest(
    vectors: DataFrame,
    is_query: Column,
    k: int = 20,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    rotations: int = 4,
    sure: float = 0.98,
    sample_rows: int = 20_000,
    block_rows: int = 8192,
    query_rows: int = 16_384,
) -> DataFrame:
    """The ``k`` nearest other rows of each query row by inner product.

    Returns query_id, rank (from 1), the neighbour's id and score; ties go to
    the smaller id. Rotations are learned from about ``sample_rows`` vectors;
    every row gets a code. Queries are taken in blocks of ``query_rows``, each
    compared with all rows in blocks of ``block_rows``. A row that just reaches
    a query's ``k`` best is found with a probability of about ``sure``, nearer
    ones more surely. Repeated rows are ranked one by one.

    Vectors that are NULL, zero, hold NULL or non-finite components, or have
    not the most common number of components take no part. With fewer than
    ``k`` others, all are returned. An empty table gives an empty one.
    """
    spark = vectors.sparkSession
    schema = "query_id long, vec_id long, score double"
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), is_query.alias("is_query")
    ).where(usable(F.col("vector")) & F.col("id").isNotNull())
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if sizes is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    size, n = sizes["size"], sizes["count"]
    rows = rows.where(F.size("vector") == size)
    drawn = rows.where(F.pmod(F.xxhash64("id"), F.lit(n)) < sample_rows).select("vector").toArrow()
    sample = matrix(drawn["vector"], size)
    sample = sample if len(sample) else np.eye(size)
    turned = learn_rotations(sample, rotations)
    radii = Radii(sample, turned, sure)
    asked = rows.where("is_query")
    blocks = asked.count() // query_rows + 1
    spread = rows.select("id", "vector").repartition(int(n // block_rows + 1))
    parts = []
    for block in range(blocks):
        held = asked.where(F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks)) == block).select("id", "vector").toArrow()
        query_ids, query_vectors = held["id"].to_numpy(), matrix(held["vector"], size)
        shared = spark.sparkContext.broadcast((turned, query_ids, query_vectors, codes(query_vectors, turned)))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            rotation, asking, wanted, wanted_codes = shared.value
            for batch in batches:
                if not batch.num_rows or not len(asking):
                    continue
                ids, own = batch["id"].to_numpy(), matrix(batch["vector"], size)
                order = np.argsort(ids, kind="stable")
                ids, own = ids[order], own[order]
                own_codes = codes(own, rotation)
                step = max(1, CELLS // len(ids))
                for low in range(0, len(asking), step):
                    part = slice(low, low + step)
                    query, spot = within(wanted[part], wanted_codes[part], asking[part], own, own_codes, ids, k, radii)
                    query = query + low
                    score = products(wanted, own, query, spot)
                    best = np.lexsort((ids[spot], -score, query))
                    query, spot, score = query[best], spot[best], score[best]
                    first = np.searchsorted(query, query, side="left")
                    top = np.arange(len(query)) - first < k
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(asking[query[top]]), pa.array(ids[spot[top]]), pa.array(score[top])],
                        ["query_id", "vec_id", "score"],
                    )

        parts.append(spread.mapInArrow(search, schema))
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        stored(found)
        .withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
