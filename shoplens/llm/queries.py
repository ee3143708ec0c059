"""The operators applied to the tables under a folder, with production settings.

Every function takes ``(spark, root)`` and returns a DataFrame.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import (
    articles,
    collocations,
    contamination,
    mixing,
    neighbours,
    paragraphs,
    repeated_spans,
    sharding,
    similar_sets,
    token_totals,
    toxicity,
    warc,
)
from shoplens.session import scratch_dir
from shoplens.sources.tables import read_table


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Place all documents in 16 shards of nearly equal bytes, equal texts together."""
    docs = read_table(spark, root, "documents")
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id",
        F.octet_length(text).cast("long").alias("bytes"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text, F.crc32(text.cast("binary"))).alias("text_key"),
    )
    placed = sharding.shard_documents(rows, F.col("text_key"), F.col("bytes") + 1)
    return placed.select(
        "doc_id",
        F.col("placement.size").alias("size"),
        "text_crc32",
        F.lit("bytes").alias("law"),
        F.col("placement.shard").alias("shard"),
        F.col("placement.slot").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words each document gives to a mix of the sources by weights 5, 2, 1."""
    mixed = mixing.mix(read_table(spark, root, "documents"))
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target", "mix.taken", "mix.copies", "mix.shards")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; one labelled row in five is held out of the fit."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    labels = read_table(spark, root, "labels").where(~toxicity.held_out(F.col("doc_id")))
    scored = toxicity.score(docs, toxicity.train(docs, labels))
    return scored.select(
        "doc_id",
        toxicity.held_out(F.col("doc_id")).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark words and items found in every document."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = contamination.find_contamination(docs, read_table(spark, root, "benchmark"))
    items = F.col("contamination.items")
    return found.select(
        "doc_id",
        "contamination.n_words",
        "contamination.n_hit",
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
        contamination.is_contaminated().alias("contaminated"),
    )


def article_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every crawled page."""
    read = articles.extract_articles(read_table(spark, root, "pages").select("page_id", "url", "html"))
    return read.select(
        "page_id", "url", F.col("article").alias("text"), F.char_length("article").cast("long").alias("n_chars")
    )


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return neighbours.nearest(read_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose four-word shingles agree to 85% or more."""
    return similar_sets.link_similar(read_table(spark, root, "documents"))


def token_totals_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Documents and tokens per source, language and tokenizer version.

    Each vocabulary in the folder named by TOKENIZER_DIR is a version. Totals
    are there at once, from an estimate of four bytes a token; the exact
    counts then revise them. Committing a batch again changes nothing.
    """
    docs = read_table(spark, root, "documents").select("source", "lang", "text")
    folder = scratch_dir(spark, f"token-totals-{uuid.uuid4().hex}")
    versions = ("byte_bpe_50k", "byte_bpe_multi_50k")
    estimate = F.coalesce(F.ceil(F.octet_length("text") / 4), F.lit(0)).cast("long")

    def changes(rows: DataFrame, before: Column, after: Callable[[str], Column]) -> DataFrame:
        each = F.explode(F.array(*[F.struct(F.lit(v).alias("version"), after(v).alias("after")) for v in versions]))
        return rows.select("source", "lang", before.alias("before"), each.alias("count")).select("source", "lang", "before", "count.*")

    token_totals.commit(changes(docs, F.lit(None).cast("long"), lambda _: estimate), folder, "estimated")
    counted = docs
    for version in versions:
        ranks = token_totals.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], f"{version}.tiktoken"))
        counted = token_totals.count_tokens(counted, ranks, result=version)
    exact = changes(counted, estimate, F.col)
    token_totals.commit(exact, folder, "exact")
    token_totals.commit(exact, folder, "exact")
    return token_totals.totals(spark, folder)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages of 50 words or more that occur in the documents more than once."""
    return repeated_spans.repeated_spans(read_table(spark, root, "documents"))


def repeated_paragraphs(spark: SparkSession, root: str) -> DataFrame:
    """Lines and parts of long lines that repeat, alike or nearly so, within passages of about 50 words or more.

    The ends of a passage lie in parts that differ, about eight words each, and short ends of lines are left out, so 28 words in whole parts are enough.
    """
    return paragraphs.similar_paragraphs(read_table(spark, root, "documents"), most_words=8, apart=3, least_passage=28)


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations.mine_collocations(read_table(spark, root, "documents"))


# The pages table has no times of its own, so all pages count as captured at the start of the crawl.
CRAWL_START = "2024-01-01 00:00:00"


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page written to WARC archives, indexed, and read back."""
    folder = scratch_dir(spark, f"archives-{uuid.uuid4().hex}")
    spark.range(1).write.parquet(f"{folder}/created")  # makes the folder on any storage
    index = warc.write_archives(read_table(spark, root, "pages"), folder, F.lit(CRAWL_START))
    return warc.read_records(index, folder, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "capture"
    )
