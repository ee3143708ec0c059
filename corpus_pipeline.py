"""Prepare a text corpus for training, stage by stage.

Each stage takes the documents its predecessor kept and returns those it
keeps; its result is written as Parquet and read again before the next one, so
a lost executor never repeats earlier stages. The last stage returns the
documents with their place in the training shards.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import contamination, mixing, sharding, similar_sets, toxicity
from shoplens.llm.storage import join_stored, stored
from shoplens.sources.tables import read_table


def unused(docs: DataFrame, name: str) -> str:
    """``name``, or a longer one if the documents have such a column."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name = f"_{name}"
    return name


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier trained on the labels takes for toxic go."""
    labels = read_table(spark, sf_dir, "labels").where(~toxicity.held_out(F.col("doc_id")))
    labelled = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    score = unused(docs, "_toxicity")
    scored = toxicity.score(docs, toxicity.train(labelled, labels), score_col=score)
    return scored.where(F.col(score) < 0.5).select(*[F.col(f"`{c}`") for c in docs.columns])


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document stays of each group that shares 80% of its five-word shingles.

    Rows are told apart by id and text, so a repeated id loses no other text;
    of rows that repeat both, one stays.
    """
    key, name = F.xxhash64("doc_id", "text"), unused(docs, "_key")
    groups = stored(
        similar_sets.link_similar(docs.select(key.alias("doc_id"), "text"), shingle=5, least=(4, 5))
        .groupBy("doc_id")
        .agg(F.first("component_id").alias("head"), F.count("*").alias("n"))
    )
    marked = stored(groups.where("doc_id <> head or n > 1").select(F.col("doc_id").alias(name), (F.col("doc_id") == F.col("head")).alias("_stays")))
    keyed = docs.withColumn(name, key)
    kept = join_stored(keyed, marked.select(name), name, "left_anti")
    repeated = marked.where("_stays").select(name)
    if not repeated.isEmpty():
        kept = kept.unionByName(join_stored(keyed, repeated, name, "left_semi").dropDuplicates([name]))
    return kept.drop(name)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents go of which a twentieth or more lies in benchmark passages."""
    result = unused(docs, "_found")
    found = contamination.find_contamination(docs, read_table(spark, sf_dir, "benchmark"), result=result)
    return found.where(~contamination.is_contaminated(result)).drop(result)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources come near their target shares."""
    part, copy = unused(docs, "_mix"), unused(docs, "_copy")
    mixed = mixing.mix(docs, result=part).withColumn(copy, F.explode(f"{part}.shards"))
    return mixed.drop(part, copy)


def place_in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``shard`` and ``slot``: 16 shards of nearly equal bytes, equal texts together.

    Columns of these names that the documents already have are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    key, place = F.xxhash64(text, F.crc32(text.cast("binary"))), unused(docs, "_placement")
    placed = sharding.shard_documents(docs, key, F.octet_length(text) + 1, result=place)
    return placed.select(
        *[F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("shard", "slot")],
        F.col(f"{place}.shard").alias("shard"),
        F.col(f"{place}.slot").alias("slot"),
    )


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("source_mix", mix_sources),
    ("shards", place_in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
