"""Every operator on NULLs, empty and long texts, repeated rows, clashing columns and no rows.

All texts are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shoplens.llm import (
    articles,
    contamination,
    mixing,
    neighbours,
    paragraphs,
    repeated_spans,
    sharding,
    similar_sets,
    token_totals,
    toxicity,
)

SCHEMA = (
    "doc_id long, text string, source string, size int, shard int, mix string, placement string, row int, "
    "n int, key string, contamination string, tokens string, `spaced name` string"
)
LONG = " ".join(f"word{i % 977}" for i in range(60_000))
ROWS = [
    (1, "plain words here", "a"),
    (1, "plain words here", "a"),
    (2, None, "a"),
    (3, "", None),
    (None, "no id at all", "b"),
    (4, " \t\n ", "b"),
    (5, LONG, "a"),
    (6, "Ünïcode wörds — 漢字 and more", None),
]
ODD = [(i, text, source, 1, 2, "x", "y", 3, 4, "k", "c", "t", "d") for i, text, source in ROWS]


def shard(docs):
    return sharding.shard_documents(docs, F.xxhash64("text"), F.length(F.coalesce("text", F.lit(""))) + 1, shards=3)


def contaminated(docs):
    items = docs.sparkSession.createDataFrame([(1, "plain words"), (None, "no id"), (3, None)], "item_id int, text string")
    return contamination.find_contamination(docs, items)


def scored(docs):
    labels = docs.sparkSession.createDataFrame([(1, 1), (5, 0), (6, None), (99, 1)], "doc_id long, toxic int")
    return toxicity.score(docs, toxicity.train(docs, labels))


def counted(docs):
    return token_totals.count_tokens(docs, {bytes([i]): i for i in range(256)})


def near(docs):
    return similar_sets.link_similar(docs)


ROW_BY_ROW = [shard, contaminated, scored, counted, near, mixing.mix]


@pytest.mark.parametrize("operator", ROW_BY_ROW)
def test_every_row_comes_back(spark, operator):
    found = operator(spark.createDataFrame(ODD, SCHEMA)).collect()
    assert len(found) == len(ODD)


@pytest.mark.parametrize("operator", [*ROW_BY_ROW, paragraphs.similar_paragraphs, repeated_spans.repeated_spans])
def test_no_rows_give_no_rows(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("operator", [paragraphs.similar_paragraphs, repeated_spans.repeated_spans])
def test_odd_rows_have_no_spans_but_the_periodic_text(spark, operator):
    found = operator(spark.createDataFrame(ODD, SCHEMA)).collect()
    assert {r["doc_id"] for r in found} <= {5}


def test_odd_pages(spark):
    rows = [(1, None, None, "x"), (2, "no url", "", "x"), (3, "http://a/", "just text &amp; <b", "x"), (3, "http://a/", "<p>x", "x")]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string, article string")
    assert [r["article"] for r in articles.extract_articles(pages).orderBy("page_id", "html").collect()] == ["", "", "x", "just text & <b"]
    assert articles.extract_articles(pages.limit(0)).count() == 0


def test_odd_vectors_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, None), (2, [0.0, 0.0]), (3, [nan, 1.0]), (4, [None, 1.0]), (5, [inf, 1.0]), (6, [1.0, 1.0]), (7, [1.0, 1.0]), (8, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(vectors, F.col("vec_id") % 2 == 0, k=5).orderBy("query_id", "rank").collect()
    assert [(r["query_id"], r["rank"], r["vec_id"], r["score"]) for r in found] == [
        (0, 1, 6, 1.0), (0, 2, 7, 1.0), (6, 1, 7, 2.0), (6, 2, 0, 1.0),
    ]
    assert neighbours.nearest(vectors.where("vec_id = 1"), F.lit(True)).count() == 0
