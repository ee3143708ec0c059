"""Phrase collocations against a plain count of all phrases. The texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter
from pathlib import Path

from shoplens.llm import collocations
from shoplens.session import ensure_checkpoint_dir


def plainly(rows: list[tuple], support: int, longest: int, top: int) -> set[tuple]:
    counts: dict[str, Counter] = {}
    for lang, text in rows:
        mine = counts.setdefault(lang or "und", Counter())
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", lowered):
            w = [x for x in re.split(r"[ \t]+", piece) if x]
            for k in range(1, longest + 1):
                mine.update(tuple(w[i : i + k]) for i in range(len(w) - k + 1))
    found = set()
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        often = [p for p, c in f.items() if len(p) > 1 and c >= support]
        scored = []
        for p in often:
            inside = [q for q in often if len(q) > len(p) and f[q] >= f[p]]
            if any(q[i : i + len(p)] == p for q in inside for i in range(len(q) - len(p) + 1)):
                continue
            score, _, left, right = min((1000 * f[p] * n // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            found.add((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return found


def texts(seed: int, n: int) -> list[tuple]:
    rng = random.Random(seed)
    common = ["Strong black coffee", "in the long run", "as a matter of fact", "ünder École 漢字"]
    rows = []
    for _ in range(n):
        words = [rng.choice(common) if rng.random() < 0.2 else f"w{int(rng.paretovariate(0.7))}" for _ in range(rng.randrange(80))]
        text = "".join(w + rng.choice([" "] * 12 + ["\t", "  ", ". ", ",", "\n", "!? ", "\x0b", "\x01"]) for w in words)
        rows.append((rng.choice(["en", "en", "en", "de", None]), text))
    return [*rows, ("en", None), ("fr", ""), ("fr", " .. \n"), (None, None), *rows[:3]]


def test_collocations_equal_a_plain_count(spark, monkeypatch):
    for seed, support, top in ((1, 5, 2000), (2, 12, 7)):
        monkeypatch.setattr(collocations, "PART_OCCURRENCES", 10 * support)
        rows = texts(seed, 600)
        docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "lang string, text string, n int, block int").repartition(5)
        found = collocations.mine_collocations(docs, support=support, top=top).collect()
        want = plainly(rows, support, 5, top)
        assert len(found) == len(want) > 10
        assert {tuple(r) for r in found} == want


def test_small_blocks_count_alike():
    """A block closes once a language or all together hold enough words; nothing is lost between blocks."""
    import pyarrow as pa

    rows = texts(3, 300)
    batch = pa.record_batch({"lang": [r[0] or "und" for r in rows], "text": [r[1] for r in rows]})
    held: dict = {}
    langs = batch.column("lang").dictionary_encode()
    codes, names = langs.indices.to_numpy(zero_copy_only=False), langs.dictionary.to_pylist()
    for found in collocations.words(batch.column("text"), collocations.PHRASE_WORDS):
        collocations._add_run(held, found, codes[found.rows], names)
    counted = Counter()
    for lang, block in held.items():
        _, terms, n = block.columns()
        counted.update({(lang, t): int(c) for t, c in zip(terms.to_pylist(), n)})
    want = Counter()
    for lang, text in rows:
        for w in re.split(r"[ \t.,;:!?\n\x0b\x0c\r]+", text or ""):
            if w:
                want[lang or "und", re.sub("[A-Z]", lambda m: m[0].lower(), w)] += 1
    assert counted == want


def test_stored_tables_are_smaller_than_the_texts(spark):
    """What the steps keep of a text takes less room than the text, though most of its words are frequent."""
    folder = Path(ensure_checkpoint_dir(spark).removeprefix("file:"))

    def room() -> int:
        return sum(f.stat().st_size for f in folder.glob("table-*/*.parquet"))

    rng = random.Random(4)
    rows = [("en", " ".join(f"word{int(rng.paretovariate(0.6)) % 5000}" for _ in range(500))) for _ in range(600)]
    before = room()
    collocations.mine_collocations(spark.createDataFrame(rows, "lang string, text string").repartition(2), support=20).collect()
    assert 0 < room() - before < sum(len(text) for _, text in rows)


def test_no_rows_and_extreme_counts(spark):
    docs = spark.createDataFrame([], "lang string, text string")
    assert collocations.mine_collocations(docs).count() == 0
    # Products of counts beyond 64 bits stay exact.
    f, n = 3 * 10**11 + 7, 9 * 10**14 + 1
    row = spark.createDataFrame([("en", ["a", "b"], f, [f + 1], [f + 2], n)], "lang string, words array<string>, f long, heads array<long>, tails array<long>, size long")
    assert collocations._ranked(row, 5).first()["score"] == 1000 * f * n // ((f + 1) * (f + 2))
