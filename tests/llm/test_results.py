"""Operators against brute force, round trips and held-out accuracy on made-up texts."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from shoplens.llm import (
    articles,
    contamination,
    mixing,
    neighbours,
    paragraphs,
    queries,
    repeated_spans,
    sharding,
    similar_sets,
    token_totals,
    toxicity,
)
from shoplens.llm.components import connected_components
from shoplens.llm.words import SPACED, words


def prose(rng: random.Random, n: int, vocabulary: int = 2000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def edited(rng: random.Random, text: list[str], share: float) -> list[str]:
    return [w if rng.random() > share else f"e{rng.randrange(10**6)}" for w in text]


def corpus(seed: int, n: int = 150) -> list[tuple[int, str]]:
    """Texts with exact copies, near copies of all degrees and a shared passage."""
    rng = random.Random(seed)
    passage, base, texts = prose(rng, 60), prose(rng, 200), []
    for i in range(n):
        kind = i % 5
        if kind == 0:
            text = edited(rng, base, rng.choice((0.0, 0.01, 0.02, 0.04)))
        elif kind == 1:
            text = prose(rng, 40) + passage + prose(rng, 30)
        elif kind == 2 and texts:
            text = rng.choice(texts)[1].split()
        else:
            text = prose(rng, rng.randrange(0, 60), 30)
        texts.append((i, " ".join(text)))
    return texts


def test_words_equal_split():
    texts = ["one Two  three", None, "", "x", "é\tÉ", "two"]
    (found,) = words(pa.array(texts), SPACED)
    assert found.counts().tolist() == [3, 0, 0, 1, 2, 1]
    assert found.hash[1] == found.hash[-1]
    assert len(set(found.hash.tolist())) == 6


def test_components_equal_union_find(spark):
    rng = random.Random(1)
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(300)] + [(i, i + 1) for i in range(500, 600)]
    root = {x: x for e in edges for x in e}

    def top(x: int) -> int:
        while root[x] != x:
            x = root[x]
        return x

    for a, b in edges:
        low, high = sorted((top(a), top(b)))
        root[high] = low
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r["node"]: r["root"] for r in found} == {x: top(x) for a, b in edges if a != b for x in (a, b)}


def test_similar_documents_equal_all_pairs(spark):
    for seed in (1, 2):
        texts = corpus(seed)
        sets = {}
        for i, text in texts:
            w = text.split()
            sets[i] = {tuple(w[j : j + 4]) for j in range(len(w) - 3)} if len(w) >= 4 else ({tuple(w)} if w else set())
        root = {i: i for i in sets}

        def top(x: int, root: dict[int, int] = root) -> int:
            while root[x] != x:
                x = root[x]
            return x

        for a in sets:
            for b in range(a):
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    low, high = sorted((top(a), top(b)))
                    root[high] = low
        found = similar_sets.link_similar(spark.createDataFrame(texts, "doc_id long, text string")).collect()
        assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {i: (len(s), top(i)) for i, s in sets.items()}


def test_similar_long_documents(spark):
    """Texts of thousands of shingles, around the similarity and around a size where rows of bits double."""
    rng = random.Random(5)
    texts = []
    for n in (515, 1030, 4000):
        base = [f"w{rng.randrange(10**6)}" for _ in range(n)]
        for share in (0, 0.01, 0.03, 0.05, 0.3):
            texts.append(edited(rng, base, share) + [f"t{j}" for j in range(rng.randrange(n // 20))])
    sets = [{tuple(w[j : j + 4]) for j in range(len(w) - 3)} for w in texts]
    least = list(range(len(sets)))
    for _ in sets:
        for a, one in enumerate(sets):
            for b, other in enumerate(sets):
                if 100 * len(one & other) >= 85 * len(one | other):
                    least[a] = min(least[a], least[b])
    assert 3 < len(set(least)) < len(sets)
    rows = [(i, " ".join(w)) for i, w in enumerate(texts)]
    found = similar_sets.link_similar(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == dict(enumerate(least))


def test_repeated_rows_have_slots_of_their_own(spark):
    rows = [(1, "a")] * 5 + [(None, None)] * 3 + [(i, "b") for i in range(2, 30)] + [(2, "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    size = F.octet_length(F.coalesce("text", F.lit(""))) + 1
    found = sharding.shard_documents(docs, F.col("text"), size, shards=3).collect()
    slots = defaultdict(list)
    for r in found:
        slots[r["placement"]["shard"]].append(r["placement"]["slot"])
    assert len(found) == len(rows)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_contamination_equals_plain_search(spark):
    rng = random.Random(3)
    items = [(i, " ".join(prose(rng, n, 40))) for i, n in enumerate([30, 13, 14, 5, 1, 2, 0, 50])]
    texts = []
    for i in range(120):
        parts = prose(rng, rng.randrange(40), 40)
        parts += items[i % 8][1].split()[rng.randrange(10) :] + prose(rng, 20, 400)
        texts.append((i, ", ".join(parts).upper()))
    windows = defaultdict(set)
    for i, text in items:
        w = text.split()
        for j in range(max(1, len(w) - 12)):
            if w:
                windows[tuple(w[j : j + 13])].add(str(i))
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    for block_bytes in (1 << 20, 200):  # one block, and several
        found = contamination.find_contamination(docs, bench, block_bytes=block_bytes).collect()
        for row in found:
            w = row["text"].lower().replace(",", " ").split()
            hit, named = set(), set()
            for size in {len(k) for k in windows}:
                for j in range(len(w) - size + 1):
                    if tuple(w[j : j + size]) in windows:
                        named |= windows[tuple(w[j : j + size])]
                        hit.update(range(j, j + size))
            result = row["contamination"]
            assert (result["n_words"], result["n_hit"], result["items"]) == (len(w), len(hit), sorted(named))
            assert {j for s in result["spans"] for j in range(s["begin"], s["end"])} == hit


def test_spans_are_cut_from_the_text(spark):
    rows = [("One, two three; four.", [(1, 3)]), ("all of it", [(0, 3)]), ("kept", [])]
    docs = spark.createDataFrame(rows, "text string, spans array<struct<begin: long, end: long>>")
    cut = docs.select(contamination.without_spans(F.col("text"), F.col("spans")).alias("t"))
    assert [r["t"].split() for r in cut.collect()] == [["One,", ";", "four."], [], ["kept"]]


def test_shards_are_even_and_keep_copies_together(spark):
    rng = random.Random(4)
    texts = [(i, f"text {i % 900 if i % 3 else 'hot'} " + "x" * (i % 900 % 50)) for i in range(3000)]
    rng.shuffle(texts)
    docs = spark.createDataFrame(texts, "doc_id long, text string").withColumn("bytes", F.length("text"))
    rows = sharding.shard_documents(docs, F.xxhash64("text"), F.col("bytes"), shards=8).collect()
    size, slots, homes = Counter(), defaultdict(list), defaultdict(set)
    for row in rows:
        place = row["placement"]
        size[place["shard"]] += row["bytes"]
        slots[place["shard"]].append(place["slot"])
        homes[row["text"]].add(place["shard"])
    assert len(rows) == 3000
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(size.values()) < 1.1 * sum(size.values()) / 8
    assert sum(len(h) > 1 for h in homes.values()) <= 0.05 * len(homes)


def test_quotas_equal_sainte_lague(spark):
    rng = random.Random(5)
    for blocks in (7, 100):
        targets = [rng.uniform(1, 50) for _ in range(9)]
        won = [0] * 9
        for _ in range(blocks):
            won[max(range(9), key=lambda i: targets[i] / (2 * won[i] + 1))] += 1
        rows = spark.createDataFrame(list(enumerate(targets)), "nr int, target double")
        found = mixing.apportion(rows, sum(targets) / blocks, shards=4).orderBy("nr").collect()
        assert [r["blocks"] for r in found] == won
        assert [sum(r["shard_blocks"]) for r in found] == won
        dealt = [sum(x) for x in zip(*(r["shard_blocks"] for r in found), strict=True)]
        assert max(dealt) - min(dealt) <= 1


def test_mix_meets_its_targets(spark):
    rng = random.Random(6)
    rows = [(i, " ".join(["w"] * rng.randrange(1, 80)), rng.choice("aaaaaabbc")) for i in range(3000)]
    rows += [(9000, "only one document here", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mix(docs).collect()
    size, target, taken = Counter(), {}, Counter()
    for row in found:
        mix = row["mix"]
        assert mix["size"] == len(row["text"].split()) and 0 <= mix["taken"] <= 3 * mix["size"]
        size[row["source"]] += mix["size"]
        taken[row["source"]] += mix["taken"]
        target[row["source"]] = mix["target"]
    # Share out by weight; what is above three times a source's size goes to the others.
    weight, total, capped = dict(zip(["a", "b", "c", None], [5, 2, 1, 5], strict=True)), sum(size.values()), set()
    while True:
        left = total - sum(3 * size[s] for s in capped)
        free = sum(w for s, w in weight.items() if s not in capped)
        above = {s for s, w in weight.items() if s not in capped and w * left / free > 3 * size[s]}
        if not above:
            break
        capped |= above
    for s, w in weight.items():
        assert np.isclose(target[s], 3 * size[s] if s in capped else w * left / free)
        assert abs(taken[s] - target[s]) <= max(20, 0.01 * target[s])
    assert sorted(map(str, found)) == sorted(map(str, mixing.mix(docs.repartition(5)).collect()))


def test_neighbours_are_found(spark):
    random_state = np.random.default_rng(7)
    vectors = random_state.standard_normal((3000, 32))
    vectors[:40] = vectors[0]  # a group of equal vectors: ties go to the smaller id
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(7)
    found = neighbours.nearest(frame, F.col("vec_id") % 20 == 0, k=10, block_rows=1000).collect()
    hit = 0
    for query in range(0, 3000, 20):
        score = (vectors * vectors[query]).sum(axis=1)
        score[query] = -np.inf
        best = np.lexsort((np.arange(3000), -score))[:10]
        own = {r["vec_id"] for r in found if r["query_id"] == query}
        assert len(own) == 10
        hit += len(own & set(best.tolist()))
    assert hit >= 0.9 * 1500


def test_neighbours_of_varied_lengths_and_in_a_loose_group(spark):
    random_state = np.random.default_rng(11)
    n, size, k = 12_000, 64, 20
    vectors = random_state.standard_normal((n, size))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    loose = vectors.copy()
    loose[: n // 3] = np.sqrt(0.86) * loose[0] + np.sqrt(0.14) * loose[: n // 3]
    for given in (vectors * random_state.lognormal(0, 0.5, (n, 1)), loose):
        rows = [(i, v.tolist()) for i, v in enumerate(given)]
        frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
        found = neighbours.nearest(frame, F.col("vec_id") % 40 == 0, k=k, block_rows=4000).collect()
        own = {(r["query_id"], r["vec_id"]) for r in found}
        hits = []
        for query in range(0, n, 40):
            score = given @ given[query]
            score[query] = -np.inf
            hits.append(np.mean([(query, i) in own for i in np.argsort(-score)[:k].tolist()]))
        assert np.mean(hits) >= 0.95
        assert np.mean(hits[: n // 120]) >= 0.95  # the loose group's own queries


def test_toxicity_is_learned_and_ignores_identity(spark):
    rng = random.Random(8)
    rows, labels = [], []
    for i in range(1500):
        toxic = i % 5 == 0
        text = prose(rng, 40, 300) + (["nasty", "vile"] if toxic else [])
        if rng.random() < (0.6 if toxic else 0.1):  # the labels are biased against one group
            text.append("women")
        rng.shuffle(text)
        rows.append((i, " ".join(text)))
        labels.append((i, int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    known = spark.createDataFrame([x for x in labels if x[0] % 3], "doc_id long, toxic int")
    model = toxicity.train(docs, known)
    found = {r["doc_id"]: r["toxicity"] for r in toxicity.score(docs, model).collect()}
    assert np.mean([(found[i] >= 0.5) == bool(t) for i, t in labels if i % 3 == 0]) > 0.98

    def gap(penalty: float) -> float:
        pair = spark.createDataFrame([(0, "women walk"), (1, "men walk")], "doc_id long, text string")
        a, b = (r["toxicity"] for r in toxicity.score(pair, toxicity.train(docs, known, penalty=penalty)).orderBy("doc_id").collect())
        return abs(np.log(a / (1 - a)) - np.log(b / (1 - b)))

    assert gap(5.0) < 0.5 * gap(0.0)


def test_articles_follow_the_host_vote(spark):
    def page(body: str, notes: str) -> str:
        return (
            "<html><head><title>t</title></head><body><nav><ul><li><a href='/'>Home</a></li></ul></nav>"
            f"<div class='box-1'><h1>Title</h1><p>{body}<p>Second &amp; <b>last</b> part.</div>"
            f"<div class='box-x'>{notes}</div><div class='comments'><p>reader says</p></div><footer>f</footer>"
        )

    rows = [(i, f"https://a.example/{i}", page("Long text of the article. " * 9, "short")) for i in range(5)]
    # This page alone would choose the other box.
    rows.append((5, "https://a.example/5", page("Brief.", "A very long note. " * 30)))
    found = articles.extract_articles(spark.createDataFrame(rows, "page_id int, url string, html string")).orderBy("page_id").collect()
    assert found[5]["article"] == "Title\nBrief.\nSecond & last part."
    assert found[0]["article"] == "Title\n" + ("Long text of the article. " * 9).strip() + "\nSecond & last part."


def test_articles_in_common_markup():
    body = "The text of this article goes on for a while. " * 5
    text = body.strip()
    cases = {
        f"<div><p>One.<hr class='nav-line'><p>{body}</div>": f"One.\n{text}",
        f"<div><input id='share'><p>{body}</div>": text,
        f"<div><p class='notice'>Mind the gap.<p>{body}</div>": text,
        f"<div><ul><li class='share'>Send<li>Point.</ul><p>{body}</div>": f"Point.\n{text}",
        f"<div><ul><li class='share'>Send</ul><p>{body}</div>": text,
        f"<div class='with-sidebar'><div class='sidebar'>Other.</div><p>{body}</div>": text,
        f"<body class='nav'><article><h1>Title</h1><p>Lead.</p><div class='text'><p>{body}</div></article></body>": f"Title\nLead.\n{text}",
        f"<div><p>{body}<span class='ad'>Buy <span>now</span> here</span> The end.</div>": f"{text} The end.",
        f"<div><p>{body}<a class='ad' href='x'><div>Buy</div></a></div>": text,
        f"<div><p><span class='ad'>Buy</p><p>{body}</div>": text,
    }
    for page, want in cases.items():
        assert articles.article_text(list(articles.blocks(page)), None) == want, page


def test_token_totals_take_deltas_once(spark, tmp_path):
    schema = "source string, lang string, version string, before long, after long"
    folder = str(tmp_path / "totals")
    first = spark.createDataFrame([("a", "en", "v1", None, 10), ("a", "en", "v1", None, 5), (None, "en", "v1", None, 7)], schema)
    second = spark.createDataFrame([("a", "en", "v1", 10, 12), ("a", "en", "v1", 5, None), (None, "en", "v1", 7, None)], schema)
    assert token_totals.commit(first, folder, "1")
    assert token_totals.commit(second, folder, "2")
    assert not token_totals.commit(second, folder, "2")
    assert [tuple(r) for r in token_totals.totals(spark, folder).collect()] == [("a", "en", "v1", 1, 12)]


def test_token_counts_cover_whole_texts(spark):
    docs = spark.createDataFrame([("ab" * 5000,), (None,), ("é x",)], "text string")
    counted = token_totals.count_tokens(docs, {bytes([i]): i for i in range(256)} | {b"ab": 256})
    assert [r["tokens"] for r in counted.collect()] == [5000, 0, 4]


def test_repeated_spans_equal_all_windows(spark):
    texts = corpus(9) + [(500, " ".join(["again and again"] * 60))]
    seen, expected = defaultdict(set), set()
    split = {i: t.split() for i, t in texts}
    for i, w in split.items():
        for j in range(len(w) - 49):
            seen[tuple(w[j : j + 50])].add((i, j))
    for places in seen.values():
        if len(places) > 1:
            expected |= {(i, j + k) for i, j in places for k in range(50)}
    found = repeated_spans.repeated_spans(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {(r["doc_id"], j) for r in found for j in range(r["begin"], r["end"])} == expected


def test_repeats_through_a_common_notice(spark):
    """Each pair of texts shares a few words on both sides of a notice that all texts hold."""
    rng = random.Random(11)
    notice, rows = prose(rng, 49), []
    for pair in range(3000):
        shared = [f"a{pair}-{j}" for j in range(3)] + notice + [f"b{pair}-{j}" for j in range(3)]
        for i in (2 * pair, 2 * pair + 1):
            rows.append((i, " ".join([f"c{i}", *shared, f"d{i}"])))
    rng.shuffle(rows)
    found = repeated_spans.repeated_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["begin"], r["end"], r["other_doc_id"]) for r in found} == {(i, 1, 56, i ^ 1) for i in range(6000)}


def test_similar_paragraphs(spark):
    rng = random.Random(10)
    base = prose(rng, 80)
    rows = [(i, "\n".join([" ".join(prose(rng, 70)), " ".join([*base[:-1], f"e{i}"]), "short line"])) for i in range(30)]
    found = paragraphs.similar_paragraphs(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["paragraph"]) for r in found} == {(i, 1) for i in range(30)}
    assert sum(not r["remove"] for r in found) == len({r["cluster"] for r in found})
    text = dict(rows)
    assert all(text[r["doc_id"]].encode()[r["begin"] : r["end"]].decode() == text[r["doc_id"]].split("\n")[1] for r in found)


def test_similar_paragraphs_among_many_less_similar(spark):
    """Pairs at 0.82 made from one template, at 0.75 to all others."""
    rng = random.Random(12)
    template, rows = prose(rng, 100), []
    for pair in range(250):
        for i in (2 * pair, 2 * pair + 1):
            own = [f"p{pair}-{j}" for j in range(5)] + [f"o{i}-{j}" for j in range(11)]
            rows.append((i, " ".join(template + own)))
    found = paragraphs.similar_paragraphs(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["kept_doc_id"], r["cluster_size"]) for r in found} == {(i, i - i % 2, 2) for i in range(500)}


def test_repeated_passage_in_short_lines(spark):
    rng = random.Random(13)
    passage = [" ".join(prose(rng, 10)) for _ in range(6)]
    rows = [(i, "\n".join([" ".join(prose(rng, 12)), *passage, " ".join(prose(rng, 9 + i))])) for i in range(2)]
    found = paragraphs.similar_paragraphs(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["paragraph"], r["remove"]) for r in found} == {(i, j, i == 1) for i in range(2) for j in range(1, 7)}


def test_similar_paragraphs_equal_all_pairs(spark):
    rng = random.Random(14)
    base = [prose(rng, rng.choice((5, 8, 9, 30, 90)), 400) for _ in range(12)]
    rows = []
    for i in range(60):
        made = [edited(rng, rng.choice(base), rng.choice((0.0, 0.01, 0.03))) for _ in range(4)]
        rows.append((i, "\n".join(" ".join(line[: len(line) - rng.randrange(2)]) for line in made)))
    lines = {(i, j): line.split() for i, text in rows for j, line in enumerate(text.split("\n"))}
    sets = {at: {tuple(w[k : k + 5]) for k in range(len(w) - 4)} for at, w in lines.items() if len(w) >= 5}
    expected = {
        a for a, x in sets.items() if any(a != b and 5 * len(x & y) >= 4 * len(x | y) for b, y in sets.items())
    }
    found = paragraphs.similar_paragraphs(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["paragraph"]) for r in found} == expected


def test_passages_within_long_lines(spark):
    """Passages inside longer lines are found; a common notice of 20 words is left alone."""
    rng = random.Random(15)
    notice, rows = " ".join(prose(rng, 20)), []
    for pair in range(20):
        passage = prose(rng, 90)
        for i in (3 * pair, 3 * pair + 1):
            rows.append((i, " ".join(prose(rng, 40) + passage + prose(rng, 30)) + "\n" + notice))
        rows.append((3 * pair + 2, "\n".join([" ".join(prose(rng, 100)), notice, " ".join(prose(rng, 30))])))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = paragraphs.similar_paragraphs(docs, most_words=50, least_passage=40).collect()
    assert {r["doc_id"] for r in found} == {i for i in range(60) if i % 3 < 2}
    assert {r["doc_id"] for r in found if r["remove"]} == {3 * pair + 1 for pair in range(20)}


def test_short_passages_anywhere_in_lines(spark, tmp_path):
    """Passages of 55 words inside lines of any length are found; repeats of 20 words are left alone."""
    rng = random.Random(16)
    notice, rows = prose(rng, 20), []

    def broken(text: list[str], size: int) -> str:
        return "\n".join(" ".join(text[i : i + size]) for i in range(0, len(text), size))

    for pair in range(100):
        passage = prose(rng, 55)
        for i, size in ((3 * pair, 400), (3 * pair + 1, (400, 45)[pair % 2])):
            rows.append((i, broken(prose(rng, rng.randrange(20, 60)) + passage + prose(rng, 60), size)))
        rows.append((3 * pair + 2, broken(prose(rng, 50) + notice + prose(rng, 50), 400)))
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = {r["doc_id"] for r in queries.repeated_paragraphs(spark, str(tmp_path)).collect()}
    assert not any(i % 3 == 2 for i in found)
    assert len(found) >= 0.9 * 200
