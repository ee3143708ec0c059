"""Conversation repair against a search over all edits. The turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from shoplens.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string"


def faults(rows: list[tuple]) -> list[str]:
    seen, found = set(), []
    for role, text in rows:
        body = text.strip(" \t\n\x0b\x0c\r")
        found.append("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else "")
        seen.add((role, text))
    return found


def searched(rows: list[tuple]) -> tuple[int, str, str]:
    """Cheapest edits by trying them in the order of cost and audit."""
    wrong = faults(rows)
    todo, done = [(0, "", 0, ())], set()
    while todo:
        cost, audit, i, out = heapq.heappop(todo)
        roles = "".join(r[:1] or "-" for r, _ in out)
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, "\n".join(f"{r}:{t}" for r, t in out)
        state = (i, roles[-1:], len(roles) == 1)
        if (state, audit) in done or not re.fullmatch("s?(ua)*u?", roles):
            continue
        done.add((state, audit))
        if len(audit) < len(rows) + 4:
            for role in ("user", "assistant"):
                heapq.heappush(todo, (cost + 2, audit + "I", i, (*out, (role, ""))))
        if i < len(rows):
            heapq.heappush(todo, (cost + 3, audit + "D", i + 1, out))
            if wrong[i] not in ("blank", "duplicate"):
                more = wrong[i] == "truncated"
                heapq.heappush(todo, (cost + more, audit + "K", i + 1, (*out, rows[i])))
                for role in ("user", "assistant"):
                    heapq.heappush(todo, (cost + 2 + more, audit + "R", i + 1, (*out, (role, rows[i][1]))))
    raise AssertionError("no repair found")


def chats(seed: int, n: int) -> dict[int, list[tuple]]:
    rng = random.Random(seed)
    return {
        i: [(rng.choice(["user", "assistant", "user", "assistant", "system", "tool", ""]), rng.choice(["Yes.", "No!", "cut off", " \n", "Why? \t", "é"]) ) for _ in range(rng.randrange(1, 7))]
        for i in range(n)
    }


def test_repairs_equal_a_search_over_all_edits(spark):
    made = chats(1, 250)
    rows = [(i, 2 * t, role, text) for i, chat in made.items() for t, (role, text) in enumerate(chat)]
    random.Random(2).shuffle(rows)
    found = conversations.repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(7))
    digests = {r["conv_id"]: r["sha256"] for r in conversations.transcript_digests(found.turns).collect()}
    audits = {r["conv_id"]: r for r in found.conversations.collect()}
    assert set(audits) == set(made)
    for i, chat in made.items():
        cost, audit, text = searched(chat)
        row, wrong = audits[i], faults(chat)
        assert (row["cost"], row["audit"]) == (cost, audit), chat
        assert digests.get(i, hashlib.sha256(b"").hexdigest()) == hashlib.sha256(text.encode()).hexdigest(), chat
        assert [row[c] for c in ("blank", "duplicate", "truncated")] == [wrong.count(c) for c in ("blank", "duplicate", "truncated")]
        initials = [role[:1] for role, _ in chat]
        assert row["illegal"] == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        assert row["gaps"] == len(chat) - 1


def test_every_split_gives_the_same_cell():
    rng = random.Random(3)
    for _ in range(60):
        kinds = "".join(rng.choice("suaxdSUAX") for _ in range(rng.randrange(2, 9)))
        chart = {(i, i + 1): conversations._turn(k) for i, k in enumerate(kinds)}
        for size in range(2, len(kinds) + 1):
            for i in range(len(kinds) - size + 1):
                splits = [conversations._join(chart[i, j], chart[j, i + size]) for j in range(i + 1, i + size)]
                assert all(s == splits[0] for s in splits)
                chart[i, i + size] = splits[0]
        assert conversations.span_cell(kinds, short=3) == chart[0, len(kinds)]


def test_long_conversation_over_many_partitions(spark):
    """One conversation holds most rows and is cut into pieces; its result is that of the whole."""
    rng = random.Random(4)
    roles = [rng.choice(["user", "assistant"]) for _ in range(3000)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [(7, t // 2, role, f"Line {t}.") for t, role in enumerate(roles)] + [(8, None, "user", "Hi."), (8, 1, "assistant", "Hello.")]
    found = conversations.repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(5))
    by_id = {r["conv_id"]: r for r in found.conversations.collect()}
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert found.turns.selectExpr("at >> 33 as piece").distinct().count() > 1
    in_order = spark.createDataFrame(rows, SCHEMA).where("conv_id = 7").orderBy("turn", "role", conversations.F.xxhash64("text")).collect()
    kinds = "".join(r["role"][0] for r in in_order)
    assert (by_id[7]["cost"], by_id[7]["audit"]) == conversations.cheapest(conversations.span_cell(kinds))[:2]
    assert by_id[7]["gaps"] == 0
    assert by_id[7]["illegal"] == sum(a + b not in ("su", "ua", "au") for a, b in zip(kinds, kinds[1:]))
    left = [r["role"][0] for r in found.turns.where("conv_id = 7").orderBy("at", "before").collect()]
    assert "".join(left) == "ua" * (len(left) // 2)
    assert by_id[8]["audit"] == "KK" and by_id[8]["gaps"] == 0


def test_odd_conversations(spark):
    rows = [(None, None, None, None, 1), (None, None, None, None, 1), (1, 5, "user", "Hi.", 1), (1, 5, "user", "Hi.", 1), (2, 1, "tool", "x" * 300_000, 1)]
    odd = spark.createDataFrame(rows, SCHEMA + ", `at` int")
    found = conversations.repair_conversations(odd)
    got = {r["conv_id"]: (r["gaps"], r["blank"], r["duplicate"], r["cost"], r["audit"]) for r in found.conversations.collect()}
    assert got == {None: (0, 2, 0, 6, "DD"), 1: (0, 0, 1, 5, "KDI"), 2: (0, 0, 0, 3, "D")}
    assert [(r["conv_id"], r["role"], r["text"]) for r in found.turns.orderBy("at", "before").collect()] == [(1, "user", "Hi."), (1, "assistant", "")]
    none = conversations.repair_conversations(odd.limit(0))
    assert none.conversations.count() == none.turns.count() == conversations.transcript_digests(none.turns).count() == 0
