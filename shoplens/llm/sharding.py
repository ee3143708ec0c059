"""Put linked documents together into shards of equal size.

Balanced label propagation: documents that share a link key start scattered
over the shards. In each round every link group votes, by bytes, for a shard
with room, and its members elsewhere move there. A move is admitted only
within the quota of its pair of shards: free room, plus what moves the other
way. Documents without links cut no edge wherever they lie, so they come last
and level the sizes.

Members of a group that lie in one shard always move together, so the rounds
work on one row per group and shard instead of one per document and link.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shoplens.llm.storage import join_stored, stored

# Movers of one pair of shards are admitted by hash bucket of their group.
MOVE_BUCKETS = 256
# Documents without links are dealt by hash bucket.
FILL_BUCKETS = 1 << 15


def _picked(values: list[int], at: Column) -> Column:
    """Element ``at`` (from 0) of a list of numbers."""
    return F.element_at(F.lit(np.asarray(values, dtype=np.int64)), (at + 1).cast("int"))


def _round(pieces: DataFrame, room: int, shards: int, only_open: bool) -> tuple[DataFrame, int]:
    """One round of moves; returns the new pieces and the bytes moved.

    With ``only_open``, small groups also turn to shards with room left.
    """
    load = [0] * shards
    for row in pieces.groupBy("shard").agg(F.sum("bytes").alias("b")).collect():
        load[row["shard"]] = row["b"]
    free = [max(0, room - x) for x in load]
    is_open = [int(x > room // 50) for x in free]
    # Small groups gather where most of them lies, whatever room is left there:
    # others leave in exchange. A large group fills shards with room one by one.
    tie = F.pmod(F.xxhash64("key", "shard"), F.lit(1 << 20)).alias("tie")
    most = F.struct("bytes", tie, F.col("shard").alias("to"))
    roomy = F.when(_picked(is_open, F.col("shard")) == 1, most)
    votes = (
        pieces.groupBy("key", "shard").agg(F.sum("bytes").alias("bytes"))
        .groupBy("key").agg(F.max(most).alias("any"), F.max(roomy).alias("open"), F.sum("bytes").alias("group_bytes"), F.count("*").alias("parts"))
        .where("parts > 1")
    )
    small = F.col("group_bytes") < room // 10
    votes = votes.select("key", F.when(small & F.lit(not only_open), F.col("any.to")).otherwise(F.col("open.to")).alias("to"), small.alias("small"))
    leaves = F.col("small") | (_picked(is_open, F.col("shard")) == 1)
    moving = F.col("to").isNotNull() & (F.col("to") != F.col("shard")) & leaves
    bucket = F.pmod(F.xxhash64("key", F.lit(7)), F.lit(MOVE_BUCKETS)).cast("int")
    wishes = pieces.join(votes, "key", "left").withColumn("bucket", bucket).withColumn("moving", moving)
    wanted = np.zeros((shards, shards, MOVE_BUCKETS), dtype=np.int64)
    sums = wishes.where("moving").groupBy("shard", "to", "bucket").agg(F.sum("bytes").alias("b"))
    for row in sums.collect():
        wanted[row["shard"], row["to"], row["bucket"]] = row["b"]
    flow = wanted.sum(axis=2)
    if not flow.any():
        return pieces, 0
    swapped = np.minimum(flow, flow.T)
    extra = flow - swapped
    share = np.minimum(1.0, np.array(free) / np.maximum(extra.sum(axis=0), 1))
    quota = swapped + extra * share[None, :]
    admitted = (np.cumsum(wanted, axis=2) <= quota[:, :, None]).sum(axis=2)
    pair = F.col("shard") * shards + F.col("to")
    goes = F.col("moving") & (F.col("bucket") < _picked(admitted.ravel().tolist(), pair))
    moved = stored(
        wishes.select("key", "start", "bytes", F.when(goes, F.col("to")).otherwise(F.col("shard")).alias("shard"))
    )
    took = int((np.cumsum(wanted, axis=2) * (np.cumsum(wanted, axis=2) <= quota[:, :, None])).max(axis=2).sum())
    return moved, took


def propagate(pieces: DataFrame, room: int, shards: int, rounds: int) -> DataFrame:
    """Gather the ``pieces`` (key, start, bytes) of each link group.

    Returns them with their final ``shard``. ``room`` is the most bytes a
    shard may hold of them. Ends early once nothing can move.
    """
    placed = stored(pieces.withColumn("shard", F.col("start")))
    # While groups gather, shards may run over by an eighth; that is relieved after.
    still = 0
    for number in range(rounds):
        placed, took = _round(placed, room + room // 8, shards, only_open=number % 2 == 1)
        still = 0 if took else still + 1
        if still == 2:
            break
    return _relieved(placed, room, shards)


def _relieved(placed: DataFrame, room: int, shards: int) -> DataFrame:
    """Move as many groups, whole, out of overfull shards as fits into others."""
    load = np.zeros(shards)
    for row in placed.groupBy("shard").agg(F.sum("bytes").alias("b")).collect():
        load[row["shard"]] = row["b"]
    steps = 1 << 16
    leaving = (np.maximum(load - room, 0) / np.maximum(load, 1) * steps).astype(np.int64)
    if not leaving.any():
        return placed
    free = np.cumsum(np.maximum(room - load, 0))
    targets = np.searchsorted(free, (np.arange(1024) + 0.5) / 1024 * free[-1])
    leaves = F.pmod(F.xxhash64("key", F.lit(11)), F.lit(steps)) < _picked(leaving.tolist(), F.col("shard"))
    target = _picked(targets.tolist(), F.pmod(F.xxhash64("key", F.lit(13)), F.lit(1024))).cast("int")
    return stored(placed.withColumn("shard", F.when(leaves, target).otherwise(F.col("shard"))))


def _fill(sums: np.ndarray, free: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Deal buckets in order to shards in proportion to ``free``.

    Returns the shard of each bucket and the bytes each shard receives.
    """
    total = sums.sum()
    if free.sum() <= 0:
        free = np.ones_like(free)
    ends = np.cumsum(free) / free.sum() * total
    middle = np.cumsum(sums) - sums / 2
    shard = np.minimum(np.searchsorted(ends, middle, side="left"), len(free) - 1)
    return shard, np.bincount(shard, weights=sums, minlength=len(free))


def shard_documents(
    docs: DataFrame,
    key: Column,
    size: Column,
    shards: int = 16,
    rounds: int = 12,
    id_col: str = "doc_id",
    slot_rows: int = 100_000,
    result: str = "placement",
) -> DataFrame:
    """Add ``result`` (shard, slot, size) to every row of ``docs``.

    Rows with equal ``key`` are linked and come to lie in one shard as far as
    they fit; rows with a NULL key have no links. Shards hold nearly equal sums
    of ``size``. Slots number the rows of a shard from 0 without gaps, in id
    hash order. Repeated rows are placed like any other; an empty table gives
    an empty one. An existing column ``result`` is replaced.
    """
    names = [c for c in docs.columns if c.lower() != result.lower()]
    # Hashes of the row fix where it starts, how it fills up and its order.
    seed = F.xxhash64(F.col(id_col), key)
    mark = F.struct(
        F.col(id_col).alias("id"),
        key.alias("key"),
        size.cast("long").alias("size"),
        F.pmod(seed, F.lit(shards)).cast("int").alias("start"),
        F.pmod(F.shiftrightunsigned(seed, 16), F.lit(FILL_BUCKETS)).cast("int").alias("bucket"),
        F.shiftrightunsigned(F.xxhash64(F.lit(3), F.col(id_col), key), 16).alias("place"),
    )
    marked = docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("doc"), mark.alias("mark")).select("doc", "mark.*")
    rows = stored(marked.drop("doc"))
    parts = rows.where("key is not null").groupBy("key", "start").agg(
        F.sum("size").alias("bytes"), F.count("*").alias("n")
    )
    groups = parts.groupBy("key").agg(F.sum("n").alias("n")).where("n > 1").select("key")
    total = rows.agg(F.sum("size").alias("b"), F.count("*").alias("n")).first()
    room = -(-(total["b"] or 0) // shards)
    placed = propagate(parts.join(groups, "key").select("key", "start", "bytes"), room, shards, rounds)
    placed = placed.select("key", "start", "shard")
    # Documents without links level the sizes: long ones first, then short ones.
    mean = (total["b"] or 0) / max(total["n"], 1)
    is_long = (F.col("size") > mean).cast("int")
    found = rows.join(placed, ["key", "start"], "left")
    loads, sums = np.zeros(shards), np.zeros((2, FILL_BUCKETS))
    held = F.when(F.col("shard").isNull(), F.col("bucket"))
    for row in found.groupBy("shard", is_long.alias("long"), held.alias("bucket")).agg(F.sum("size").alias("b")).collect():
        if row["shard"] is None:
            sums[row["long"], row["bucket"]] = row["b"]
        else:
            loads[row["shard"]] += row["b"]
    long_at, took = _fill(sums[1], np.maximum(room - loads, 0))
    short_at, _ = _fill(sums[0], np.maximum(room - loads - took, 0))
    filled = _picked(np.concatenate([short_at, long_at]).tolist(), is_long * FILL_BUCKETS + F.col("bucket"))
    shard = F.coalesce("shard", filled).cast("int").alias("shard")
    # Each shard's rows are numbered in pieces, every piece by a task of its own.
    pieces = max(1, total["n"] // shards // slot_rows + 1) * 8
    piece = F.pmod(F.col("place"), F.lit(pieces)).alias("piece")
    ahead = Window.partitionBy("shard").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = found.groupBy(shard, piece).agg(F.count("*").alias("n"))
    starts = stored(starts.select("shard", "piece", F.coalesce(F.sum("n").over(ahead), F.lit(0)).alias("first")))
    # Only these narrow rows are sorted. Rows that repeat an id, key and size follow
    # one another and share an entry, the first slot of them all.
    same = ["id", "key", "size"]
    inside = Window.partitionBy("shard", "piece").orderBy("place", *same)
    slots = found.select(*same, "place", shard, piece).withColumn("nr", F.row_number().over(inside))
    slots = slots.join(starts, ["shard", "piece"])
    slots = slots.groupBy(*same).agg(
        F.first("shard").alias("shard"), F.min(F.col("first") + F.col("nr") - 1).alias("slot"), F.count("*").alias("copies")
    )
    slots = stored(slots.select(*[F.col(c).alias(f"at_{c}") for c in same], "shard", "slot", "copies"))
    is_same = F.lit(True)
    for c in same:
        is_same = is_same & F.col(c).eqNullSafe(F.col(f"at_{c}"))
    single = join_stored(marked, slots.where("copies = 1"), is_same).select("doc", "shard", "slot", "size")
    repeats = join_stored(marked, slots.where("copies > 1"), is_same)
    nth = F.row_number().over(Window.partitionBy(*same).orderBy("place")) - 1
    repeats = repeats.select("doc", "shard", (F.col("slot") + nth).alias("slot"), "size")
    return single.unionByName(repeats).select(
        *[F.col(f"doc.`{c}`").alias(c) for c in names], F.struct("shard", "slot", "size").alias(result)
    )
