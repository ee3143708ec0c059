"""Mix sources to target weights by Sainte-Laguë apportionment.

The mix is as large as the corpus and is made of equal blocks of words. Each
source's target follows its weight, up to a limit of repeats; what a limited
source cannot take goes to the others by weight. The blocks are allocated by
highest quotients, which gives every source a whole number of blocks, dealt
evenly to the shards of the mix. A source's documents stand in a seeded
order; it fills its blocks from the start of that order, and begins anew when
it takes more than it has.

Everything is DataFrame work. Only narrow rows are shuffled; texts stay in
their scan, where each row's share follows from its source's cut-off.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shoplens.llm.storage import stored

# Places in a source's seeded order run from 0 to PLACES - 1.
PLACES = 1 << 48


def word_count(text: Column) -> Column:
    """Number of words between white space; NULL has none."""
    marks = F.regexp_replace(text, "[^\\x20\\x09-\\x0D]+", "x")
    return F.coalesce(F.length(F.translate(marks, " \t\n\x0b\f\r", "")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], limit: int) -> DataFrame:
    """Target words per source from ``sizes`` (source, source_size).

    Weights repeat along the sources in code point order, NULL last. A source
    is limited when an equal share per weight would give it more than ``limit``
    times its size; taken in order of size per weight, the limited ones come
    first, so running sums find them without iterating.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(w) for w in weights])
    ranked = sizes.withColumn("nr", F.row_number().over(ordered)).withColumn(
        "weight", F.element_at(cycle, ((F.col("nr") - 1) % len(weights) + 1).cast("int"))
    )
    by_room = Window.orderBy(F.col("source_size") / F.col("weight"), "nr")
    sofar, whole = by_room.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    room = F.lit(limit) * F.col("source_size")
    left = F.sum("source_size").over(whole) - F.coalesce(F.sum(room).over(sofar), F.lit(0))
    weight_left = F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(sofar), F.lit(0))
    shared = ranked.withColumn("level", left / weight_left).withColumn("room", room)
    limited = F.col("room") <= F.col("weight") * F.col("level")
    level = F.max(F.when(~limited, F.col("level"))).over(whole)
    target = F.when(limited, F.col("room").cast("double")).otherwise(F.col("weight") * level)
    return shared.select("source", "nr", "source_size", target.cast("double").alias("target"))


def apportion(targets: DataFrame, block_words: int, shards: int = 1) -> DataFrame:
    """Whole blocks per source by Sainte-Laguë's highest quotients.

    ``targets`` has nr, target and more; ``blocks`` and ``shard_blocks``, the
    quota in each shard of the mix, are added. A source with target t holds
    round(t * x) blocks once all quotients above 1 / x are served. An x that is
    surely too small gives blocks that are certain, one surely too large an
    end, and the few quotients between them are ranked.
    """
    whole = Window.partitionBy()
    total, sources = F.greatest(F.sum("target").over(whole), F.lit(1.0)), F.count("*").over(whole)
    seats = F.greatest(F.round(total / block_words), F.lit(1))
    low = F.greatest((seats - sources / 2) / total, F.lit(0.0))
    high = (seats + sources / 2 + 1) / total
    held = targets.withColumn("seats", seats).withColumn(
        "certain", F.when(F.col("target") > 0, F.floor(F.col("target") * low + 0.5)).otherwise(0)
    )
    held = held.withColumn(
        "last", F.when(F.col("target") > 0, F.floor(F.col("target") * high + 0.5)).otherwise(0)
    )
    held = held.withColumn("open", F.col("seats") - F.sum("certain").over(whole))
    rivals = held.where("last > certain").select(
        "nr", "open", "target", F.explode(F.sequence(F.col("certain"), F.col("last") - 1)).alias("seat")
    )
    by_quotient = Window.orderBy((F.col("target") / (2 * F.col("seat") + 1)).desc(), "nr")
    won = (
        rivals.withColumn("place", F.row_number().over(by_quotient))
        .where("place <= open")
        .groupBy("nr")
        .agg(F.count("*").alias("won"))
    )
    blocks = F.col("certain") + F.coalesce("won", F.lit(0))
    dealt = held.join(won, "nr", "left").withColumn("blocks", blocks.cast("long"))
    # Blocks are numbered through all sources and dealt round the shards.
    ahead = Window.orderBy("nr").rowsBetween(Window.unboundedPreceding, -1)
    dealt = dealt.withColumn("first_block", F.coalesce(F.sum("blocks").over(ahead), F.lit(0)))
    before = F.col("first_block")
    in_shard = F.transform(
        F.sequence(F.lit(0), F.lit(shards - 1)),
        lambda s: F.floor((before + F.col("blocks") - s + shards - 1) / shards)
        - F.floor((before - s + shards - 1) / shards),
    )
    return dealt.withColumn("shard_blocks", in_shard).drop("seats", "certain", "last", "open", "won")


def _cut_offs(rows: DataFrame, wanted: DataFrame, buckets: int) -> DataFrame:
    """Place up to which each source's ``rows`` (nr, place, size) hold ``words`` of ``wanted``.

    Sums per bucket of places find the bucket in which a source's words end;
    only the rows of that bucket are then put in order. Returns nr, cut, held.
    """
    width = PLACES // buckets
    slot = (F.col("place") / width).cast("long")
    ahead = Window.partitionBy("nr").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy("nr", slot.alias("slot")).agg(F.sum("size").alias("sum"))
    sums = sums.withColumn("before", F.coalesce(F.sum("sum").over(ahead), F.lit(0))).join(wanted, "nr")
    last = sums.where("before < words and words <= before + sum").select("nr", "slot", "before", "words")
    inside = rows.withColumn("slot", slot).join(last, ["nr", "slot"])
    upto = Window.partitionBy("nr").orderBy("place").rangeBetween(Window.unboundedPreceding, 0)
    inside = inside.withColumn("held", F.col("before") + F.sum("size").over(upto))
    # The row at the border comes along if that leaves the smaller error.
    taken = F.col("held") - F.col("words") <= F.col("words") - (F.col("held") - F.col("size"))
    ends = inside.groupBy("nr").agg(
        F.max(F.when(taken, F.col("place"))).alias("cut"),
        F.max(F.when(taken, F.col("held"))).alias("held"),
        F.first("slot").alias("slot"),
        F.first("before").alias("before"),
    )
    full = sums.groupBy("nr").agg(F.sum("sum").alias("all"))
    return (
        wanted.join(full, "nr", "left")
        .join(ends, "nr", "left")
        .select(
            "nr",
            F.when((F.col("words") <= 0) | F.col("all").isNull(), -1)
            .when(F.col("words") > F.col("all"), PLACES)
            .otherwise(F.coalesce("cut", F.col("slot") * width - 1, F.lit(-1)))
            .cast("long")
            .alias("cut"),
            F.when((F.col("words") <= 0) | F.col("all").isNull(), 0)
            .when(F.col("words") > F.col("all"), F.col("all"))
            .otherwise(F.coalesce("held", "before", F.lit(0)))
            .cast("long")
            .alias("held"),
        )
    )


def mix(
    docs: DataFrame,
    weights: tuple[int, ...] = (5, 2, 1),
    limit: int = 3,
    block_words: int = 16,
    shards: int = 16,
    seed: int = 0,
    text_col: str = "text",
    source_col: str = "source",
    id_col: str = "doc_id",
    buckets: int = 4096,
    result: str = "mix",
) -> DataFrame:
    """Add each row's part in the mix to ``docs``.

    Adds a struct ``result``: size (words), source_size, target (words of the
    source), copies (how often the whole document is taken, 0 to ``limit``),
    taken (size * copies) and shards (shard of the mix for each copy).

    Each source takes its words first from documents of more than mean length,
    then makes up the exact remainder from shorter ones, so it ends within
    about half a short document of its blocks. NULL texts and texts without
    words have size 0. Rows with equal id and text share their fate. A NULL
    source is a source. Reruns give the same mix for the same rows and seed. An
    empty table gives an empty one; an existing column ``result`` is replaced.
    """
    size = word_count(F.col(text_col))
    place = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)), 16)
    rows = stored(
        docs.select(F.col(source_col).alias("source"), size.alias("size"), place.alias("place"))
    )
    sums = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    quotas = stored(
        apportion(source_targets(sums.drop("n"), weights, limit), block_words, shards).join(
            sums.select(F.col("source").alias("_source"), "n"), F.col("source").eqNullSafe(F.col("_source"))
        ).drop("_source")
    )
    asked = F.least(F.col("blocks") * block_words, limit * F.col("source_size"))
    whole = F.when(F.col("source_size") > 0, F.floor(asked / F.col("source_size"))).otherwise(0)
    plan = quotas.withColumn("whole", whole).withColumn("rest", asked - F.col("whole") * F.col("source_size"))
    plan = plan.withColumn("mean", F.col("source_size") / F.col("n"))
    numbered = rows.join(
        plan.select(F.col("source").alias("_source"), "nr", "mean"),
        F.col("source").eqNullSafe(F.col("_source")),
    ).select("nr", "place", "size", (F.col("size") > F.col("mean")).alias("long"))
    share = numbered.where("long").groupBy("nr").agg(F.sum("size").alias("long_size"))
    first = plan.join(share, "nr", "left").select(
        "nr",
        F.floor(F.col("rest") * F.coalesce("long_size", F.lit(0)) / F.greatest("source_size", F.lit(1))).alias("words"),
    )
    long_cut = stored(_cut_offs(numbered.where("long"), first, buckets))
    second = plan.join(long_cut, "nr").select("nr", (F.col("rest") - F.col("held")).alias("words"))
    short_cut = stored(_cut_offs(numbered.where("not long"), second, buckets))
    cuts = stored(
        plan.join(long_cut.select("nr", F.col("cut").alias("long_cut")), "nr")
        .join(short_cut.select("nr", F.col("cut").alias("short_cut")), "nr")
        .select(F.struct("*").alias("_plan"))
    )
    p = F.col("_plan")
    # The document's own columns stay in a struct, where none can clash with those added here.
    seen = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_doc"), size.alias("_size"), place.alias("_place"))
    cut = F.when(F.col("_size") > p["mean"], p["long_cut"]).otherwise(p["short_cut"])
    copies = F.least(p["whole"] + (F.col("_place") <= cut).cast("long"), F.lit(limit)).cast("int")
    # Equal slices of the seeded order stand for a source's blocks.
    def block(copy: Column) -> Column:
        return F.floor((copy + F.col("_place") / PLACES) / F.col("_copies") * p["blocks"])

    joined = seen.join(cuts, F.col("_doc")[source_col].eqNullSafe(p["source"])).withColumn("_copies", copies)
    dealt = F.when(
        F.col("_copies") > 0,
        F.transform(
            F.sequence(F.lit(0), F.col("_copies") - 1),
            lambda copy: ((p["first_block"] + block(copy)) % shards).cast("int"),
        ),
    ).otherwise(F.array().cast("array<int>"))
    part = F.struct(
        F.col("_size").alias("size"),
        p["source_size"].alias("source_size"),
        p["target"].alias("target"),
        F.col("_copies").alias("copies"),
        (F.col("_size") * F.col("_copies")).alias("taken"),
        dealt.alias("shards"),
    )
    kept = [F.col("_doc")[c].alias(c) for c in docs.columns if c.lower() != result.lower()]
    return joined.select("_doc", part.alias("_part")).select(*kept, F.col("_part").alias(result))
