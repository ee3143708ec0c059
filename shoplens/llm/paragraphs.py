"""Near-duplicate paragraphs across documents by MinHash bands.

A paragraph is a line of a text, or a part of a long line cut where its words
say so. Paragraphs that agree in all rows of a band meet, and what meets is
compared by exact Jaccard similarity: first with two paragraphs of the band,
then with all those not yet in the same group. The number of bands follows from
the recall asked for at the least similarity. Linked paragraphs form clusters.
Those that follow each other in several places form passages, with one paragraph
between them at most that differs, and passages long enough are reported: one
member of each cluster stays, the others can go.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shoplens.llm.components import connected_components
from shoplens.llm.similar_sets import ROW_WORDS, long_row, may_link, open_pairs, row_of_bits
from shoplens.llm.storage import stored
from shoplens.llm.words import SPACED, U64, Words, mixed, shingles, words


SEEN = 500_000  # names of paragraphs that a task remembers


def bands_for(similarity: float, rows: int, recall: float) -> int:
    """Bands of ``rows`` hashes that bring a pair of this similarity together often enough."""
    return max(1, math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows)))


def _cuts(hashed: np.ndarray, line: np.ndarray, apart: int) -> np.ndarray:
    """Words whose hash is the lowest among ``apart`` words of their line on either side."""
    lowest = np.ones(len(hashed), bool)
    for step in range(1, min(apart + 1, len(hashed))):
        other = line[step:] != line[:-step]
        lowest[step:] &= other | (hashed[step:] < hashed[:-step])
        lowest[:-step] &= other | (hashed[:-step] <= hashed[step:])
    return np.flatnonzero(lowest)


def lines(
    found: Words, least_words: int, most_words: int | None = None, apart: int = 12
) -> tuple[Words, np.ndarray, np.ndarray]:
    """The lines of at least ``least_words`` words, as texts of their own.

    Lines of more than ``most_words`` words are cut at places that depend on the
    words nearby only, more than ``apart`` words from each other, so that copies
    within other lines are cut alike. Returns the words, the text each part
    belongs to and the number of its line in the text.
    """
    ends = np.flatnonzero(found.data == 10)
    cut = np.unique(np.concatenate([found.text_at, ends + 1]))
    cut = cut[cut <= len(found.data)]
    first = np.searchsorted(found.start, cut)
    text = np.searchsorted(found.text_at, cut[:-1], side="right") - 1
    number = np.arange(len(text)) - np.searchsorted(text, text, side="left")
    size = np.diff(first)
    if most_words is not None and len(found.hash):
        line = np.repeat(np.arange(len(size)), size)
        places = _cuts(found.hash, line, apart)
        places = places[(size[line[places]] > most_words) & (places > first[line[places]])]
        owner = np.concatenate([np.arange(len(size)), line[places]])
        begins = np.concatenate([first[:-1], places])
        order = np.lexsort((begins, owner))
        owner, first = owner[order], np.append(begins[order], first[-1])
        text, number, size = text[owner], number[owner], np.diff(first)
    kept = np.flatnonzero(size >= least_words)
    at = np.repeat(first[kept] - (np.cumsum(size[kept]) - size[kept]), size[kept]) + np.arange(size[kept].sum())
    begins = np.concatenate([[0], np.cumsum(size[kept])]).astype(np.int64)
    part = replace(found, first=begins, start=found.start[at], end=found.end[at], hash=found.hash[at])
    return part, text[kept], number[kept]


def _sets(part: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each line, where each line's begin, and a 64-bit name per line."""
    hashed, first = shingles(part, size)
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    order = np.lexsort((hashed, owner))
    hashed, owner = hashed[order], owner[order]
    new = np.ones(len(hashed), bool)
    new[1:] = (hashed[1:] != hashed[:-1]) | (owner[1:] != owner[:-1])
    hashed, owner = hashed[new], owner[new]
    first = np.searchsorted(owner, np.arange(len(first)))
    total = np.add.reduceat(hashed, first[:-1]) if len(hashed) else np.zeros(0, np.uint64)
    return hashed, first, mixed(total + np.diff(first).astype(np.uint64)).view(np.int64)


def similar_paragraphs(
    docs: DataFrame,
    least_words: int = 5,
    shingle: int = 5,
    similarity: tuple[int, int] = (4, 5),
    rows: int = 3,
    recall: float = 0.999,
    most_words: int | None = None,
    apart: int = 12,
    least_passage: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Paragraphs that occur elsewhere too, alike or nearly so.

    Returns one row per paragraph of a cluster of two or more: doc_id,
    paragraph (its number among the text's lines, from 0), begin and end (byte
    range in the UTF-8 text), n_words, cluster, cluster_size, kept_doc_id and
    kept_paragraph (the member that stays: smallest document, first line) and
    remove (true for all others).

    Paragraphs of fewer than ``least_words`` words are left alone; by default
    those without a whole shingle. Lines of more than ``most_words`` words are
    cut into several paragraphs, so that repeats within them are found too;
    unless it is given, lines stay whole. Cuts are more than ``apart`` words from
    each other, about twice as many on average: a repeat loses about that many
    words at either end, where its paragraphs hold other words as well. Only
    passages of at least ``least_passage`` words are reported: repeated paragraphs
    of which each two neighbours follow each other elsewhere as well, with one
    other paragraph between them at most. Cluster sizes count reported paragraphs.

    Words lie between white space; A-Z count as a-z. NULL and empty texts have
    no paragraphs. Repeats within a document count like others, and so do
    repeated rows. An empty table gives an empty one.
    """
    top, bottom = similarity
    bands = bands_for(top / bottom, rows, recall)
    columns = [f"b{i}" for i in range(ROW_WORDS)]
    factors = mixed(np.arange(1, bands * rows + 1, dtype=np.uint64)) | U64(1)
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    # With fewer shingles, one that differs already takes a pair below the similarity.
    least_shingles = math.ceil(top / (bottom - top)) if top < bottom else math.inf

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"]
            for found in words(batch["text"], SPACED):
                part, text, number = lines(found, least_words, most_words, apart)
                if not len(text):
                    continue
                name = _sets(part, shingle)[2]
                at = found.text_at[text]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["row"].take(pa.array(text + found.rows.start)), ids.take(pa.array(text + found.rows.start)),
                        pa.array(number), pa.array(np.arange(len(text)) - np.searchsorted(text, text, side="left")),
                        pa.array(part.start[part.first[:-1]] - at), pa.array(part.end[part.first[1:] - 1] - at),
                        pa.array(part.counts()), pa.array(name),
                    ],
                    ["row", "doc_id", "paragraph", "place", "begin", "end", "n_words", "name"],
                )

    def banded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # spares most copies of a paragraph the shuffle
        for batch in batches:
            for found in words(batch["text"], SPACED):
                hashed, first, name = _sets(lines(found, least_words, most_words, apart)[0], shingle)
                new = np.zeros(len(name), bool)
                new[np.unique(name, return_index=True)[1]] = True
                new &= np.diff(first) >= least_shingles
                new[new] = [x not in seen for x in name[new].tolist()]
                if not new.any():
                    continue
                if len(seen) > SEEN:
                    seen.clear()
                seen.update(name[new].tolist())
                low = np.stack([np.minimum.reduceat(hashed * f, first[:-1])[new] for f in factors], axis=1)
                keys = np.zeros((len(low), bands), np.uint64)
                for row in range(rows):
                    keys = mixed(keys + low[:, row::rows])
                keys = mixed(keys + np.arange(bands, dtype=np.uint64)).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.ravel()), pa.array(np.repeat(name[new], bands))], ["band", "name"]
                )

    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = batch["names"].to_pylist()
            for found in words(batch["text"], SPACED):
                hashed, first, name = _sets(lines(found, least_words, most_words, apart)[0], shingle)
                spots = np.flatnonzero(np.isin(name, [x for names in wanted[found.rows] for x in names]))
                sets = [hashed[first[i] : first[i + 1]] for i in spots]
                bits = np.array([row_of_bits(x) for x in sets], np.int64).reshape(-1, ROW_WORDS).T.copy()
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(name[spots], pa.int64()),
                        pa.array([x.view(np.int64) for x in sets], pa.list_(pa.int64())),
                        *map(pa.array, bits),
                        pa.array([long_row(x) for x in sets], pa.list_(pa.int64())),
                    ],
                    ["name", "tokens", *columns, "long"],
                )

    found = stored(
        docs.withColumn("row", F.monotonically_increasing_id()).mapInArrow(
            read,
            "row long, doc_id long, paragraph long, place long, begin long, end long, n_words long, name long",
        )
    )
    # Equal paragraphs have equal names. Both uses share one shuffle by band.
    meeting = docs.select("text").mapInArrow(banded, "band long, name long").repartition("band")
    met = meeting.groupBy("band").agg(F.min("name").alias("low"), F.max("name").alias("high")).where("low <> high")
    shared = stored(meeting.join(met, "band").distinct())
    pairs = (
        shared.select("name", F.explode(F.array("low", "high")).alias("pivot"))
        .where("name <> pivot").select(F.greatest("name", "pivot").alias("a"), F.least("name", "pivot").alias("b")).distinct()
    )
    chosen = found.join(shared.select("name").distinct(), "name").groupBy("name").agg(F.min("doc_id").alias("doc_id"))
    chosen = chosen.groupBy("doc_id").agg(F.collect_set("name").alias("names"))
    schema = f"name long, tokens array<long>, {', '.join(f'{b} long' for b in columns)}, long array<long>"
    sets = stored(docs.join(chosen, "doc_id").select("text", "names").mapInArrow(contents, schema).dropDuplicates(["name"]))
    one = sets.select(F.col("name").alias("a"), F.col("tokens").alias("one"))
    other = sets.select(F.col("name").alias("b"), F.col("tokens").alias("other"))
    common = F.size(F.array_intersect("one", "other"))
    near = bottom * common >= top * (F.size("one") + F.size("other") - common)

    def linked(pairs: DataFrame) -> DataFrame:
        return stored(pairs.join(one, "a").join(other, "b").where(near).select("a", "b"))

    first = linked(pairs)
    matrix = sets.select(
        F.col("name").alias("set"), F.lit(0).alias("id"), F.size("tokens").alias("n"), F.struct(*columns).alias("row"), "long"
    )
    placed = shared.select(F.col("band").alias("bucket"), F.col("name").alias("set"))
    still_open = open_pairs(placed, matrix, stored(connected_components(first)), top, bottom)
    links = first.unionByName(linked(still_open.where(may_link(top, bottom)).select("a", "b").distinct()))
    roots = connected_components(links).select(F.col("node").alias("name"), "root")

    # Per name first, so a paragraph with very many copies stays spread out.
    counted = found.groupBy("name").agg(F.count("*").alias("n")).join(roots, "name", "left").where("n > 1 or root IS NOT NULL")
    repeated = found.join(counted.select("name", F.coalesce("root", "name").alias("cluster")), "name")

    # Passages: paragraphs of a text that follow each other in two places or more. An edit changes one between them.
    along = Window.partitionBy("row").orderBy("place")
    follows = F.lag("place").over(along) >= F.col("place") - 2
    repeated = stored(repeated.withColumn("link", F.when(follows, F.xxhash64(F.lag("cluster").over(along), "cluster"))))
    links = repeated.where("link IS NOT NULL").groupBy("link").agg(F.count("*").alias("n")).where("n > 1")
    linked_up = repeated.join(links, "link", "left").withColumn("passage", F.sum(F.col("n").isNull().cast("int")).over(along))
    length = F.sum("n_words").over(Window.partitionBy("row", "passage"))
    passages = stored(linked_up.withColumn("length", length).where(F.col("length") >= least_passage).drop("n", "link"))

    spot = F.struct("doc_id", "paragraph", "begin", "row")
    sizes = passages.groupBy("cluster").agg(F.count("*").alias("cluster_size"), F.min(spot).alias("kept"))
    return passages.join(sizes.where("cluster_size > 1"), "cluster").select(
        "doc_id", "paragraph", "begin", "end", "n_words", "cluster", "cluster_size",
        F.col("kept.doc_id").alias("kept_doc_id"), F.col("kept.paragraph").alias("kept_paragraph"),
        (~spot.eqNullSafe(F.col("kept"))).alias("remove"),
    )
