"""Stages of the corpus pipeline on small, odd tables. All texts are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline as pipeline
import pytest
from pyspark.sql import functions as F

from shoplens.llm import mixing, storage

# Names that the stages and operators use themselves.
CLASHING = ("mix", "_mix", "_key", "_copy", "_size", "_place", "_found", "_toxicity", "shards", "placement", "size")
SCHEMA = "doc_id long, text string, source string, " + ", ".join(f"{c} string" for c in CLASHING)


def text(rng: random.Random, n: int) -> str:
    return " ".join(f"w{rng.randrange(3000)}" for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """(folder, documents, texts by what should happen to them)."""
    rng = random.Random(3)
    clean = [text(rng, rng.randrange(30, 90)) for _ in range(120)]
    toxic = [f"{text(rng, 30)} nasty vile nasty vile" for _ in range(60)]
    item = text(rng, 20)
    leaked = f"{text(rng, 20)} {item} {text(rng, 20)}"
    near = f"{clean[0]} end"
    texts = [*clean, *toxic, leaked, near, clean[1], None, "", " \n"]
    rows = [(i, t, "ab"[i % 2], *CLASHING) for i, t in enumerate(texts)]
    rows += [rows[2], (None, clean[3] + " without id " + text(rng, 30), None, *CLASHING)]
    root = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.createDataFrame(rows, SCHEMA)
    docs.write.parquet(f"{root}/documents.parquet")
    labels = [(i, int(t in toxic)) for i, t in enumerate(texts)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([("q1", item), ("q2", None)], "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")
    return root, docs, clean, toxic, leaked, near


def intact(rows) -> bool:
    return all(r[c] == c for r in rows for c in CLASHING)


def test_toxic_documents_go(spark, corpus):
    root, docs, clean, toxic, *_ = corpus
    kept = pipeline.drop_toxic(spark, docs, root)
    assert kept.columns == docs.columns
    rows = kept.collect()
    assert intact(rows)
    texts = {r["text"] for r in rows}
    assert not texts & set(toxic) and set(clean) <= texts


@pytest.mark.parametrize("small", [storage.SMALL, 0])
def test_one_of_each_group_of_near_copies_stays(spark, corpus, monkeypatch, small):
    monkeypatch.setattr(storage, "SMALL", small)
    root, docs, clean, toxic, leaked, near = corpus
    kept = pipeline.drop_near_copies(spark, docs, root)
    assert kept.columns == docs.columns
    rows = kept.collect()
    assert intact(rows)
    found = Counter(r["text"] for r in rows)
    assert found[clean[0]] + found[near] == 1
    assert all(found[t] == 1 for t in [*clean[1:], *toxic, leaked, None, "", " \n"])
    assert sum(r["doc_id"] is None for r in rows) == 1


def test_contaminated_documents_go(spark, corpus):
    root, docs, clean, _, leaked, _ = corpus
    kept = pipeline.drop_contaminated(spark, docs, root)
    assert sorted(kept.columns) == sorted(docs.columns)
    rows = kept.collect()
    assert intact(rows) and len(rows) == docs.count() - 1
    assert leaked not in {r["text"] for r in rows}


def test_mixed_sources_repeat_whole_documents(spark, corpus):
    root, docs, *_ = corpus
    mixed = pipeline.mix_sources(spark, docs, root)
    assert mixed.columns == docs.columns
    rows = mixed.collect()
    assert intact(rows)
    copies = {(r["doc_id"], r["text"]): r["mix"]["copies"] for r in mixing.mix(docs).collect()}
    assert Counter((r["doc_id"], r["text"]) for r in rows if r["doc_id"] != 2) == +Counter({k: v for k, v in copies.items() if k[0] != 2})


@pytest.mark.parametrize("small", [storage.SMALL, 0])
def test_every_document_has_a_slot(spark, corpus, monkeypatch, small):
    monkeypatch.setattr(storage, "SMALL", small)
    root, docs, *_ = corpus
    placed = pipeline.place_in_shards(spark, docs.withColumn("shard", F.lit("old")), root)
    assert placed.columns == [*docs.columns, "shard", "slot"]
    rows = placed.collect()
    assert intact(rows) and len(rows) == docs.count()
    for shard in {r["shard"] for r in rows}:
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))


@pytest.mark.parametrize("stage", [s for _, s in pipeline.STAGES])
def test_no_documents(spark, corpus, stage):
    root, docs, *_ = corpus
    assert stage(spark, docs.limit(0), root).count() == 0


def test_every_shard_of_the_mix_gets_its_quota(spark):
    rng = random.Random(5)
    rows = [(i, text(rng, rng.randrange(20, 60)), rng.choice("aaab")) for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    words: Counter = Counter()
    for r in mixing.mix(docs, shards=4).select("source", "mix.size", F.explode("mix.shards").alias("shard")).collect():
        words[r["source"], r["shard"]] += r["size"]
    for source in "ab":
        even = sum(words[source, s] for s in range(4)) / 4
        assert all(abs(words[source, s] - even) < 0.12 * even for s in range(4))
