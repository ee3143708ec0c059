"""Repair of conversation structure by weighted parsing of intervals.

A sound conversation may open with a system turn and then alternates between
user and assistant. Each span of turns has a cell: for every shape that its
repaired turns can take, the cheapest edits that get there. A shape is the first
and the last role, which are the nonterminals of a grammar in Chomsky normal
form: a span's shape is a single edited turn or two shapes side by side. Every
part of a sound conversation has a shape of its own, so all ways to split a span
give the same cell, and each span is put together once, from its two halves,
shorter spans first. Cells are closed under insertion: a shape next to an
inserted turn is one of the span's shapes too.

Conversations are cut into pieces where the sorted rows change partitions, so
one of any length is parsed by several tasks; only its cells meet in one. Texts
are never gathered.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import stored

KEEP, DELETE, INSERT, REROLE = "KDIR"
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 3, 2, 2, 1

# Role initials that may follow each other.
FOLLOWS = ("su", "ua", "au")

# First and last role of a span's repaired turns: none at all, a lone system turn, or a run of turns.
SHAPES = ("", "s", "su", "sa", "uu", "ua", "au", "aa")
SOUND = ("", "ua", "sa")

Cell = dict[str, tuple[int, str]]
CELLS = "array<struct<cost: long, audit: string>>"
REPAIR = "struct<cost: long, audit: string, parts: array<struct<at: long, edits: array<struct<row: int, edit: string, role: string>>>>>"


def _rules() -> dict[tuple[str, str], str]:
    """The shape of two spans side by side, where that is allowed."""
    found = {}
    for left in SHAPES:
        for right in SHAPES:
            if not left or not right:
                found[left, right] = left or right
            elif left[-1] + right[0] in FOLLOWS:
                found[left, right] = left[0] + right[-1]
    return found


RULES = _rules()


def _add(cell: Cell, shape: str, cost: int, audit: str) -> None:
    known = cell.get(shape)
    if known is None or (cost, audit) < known:
        cell[shape] = (cost, audit)


def _join(left: Cell, right: Cell) -> Cell:
    """Cell of two adjacent spans."""
    found: Cell = {}
    for a, (cost, audit) in left.items():
        for b, (more, edits) in right.items():
            shape = RULES.get((a, b))
            if shape is not None:
                _add(found, shape, cost + more, audit + edits)
    return found


def _with_insertions(cell: Cell) -> Cell:
    """Close a cell under turns inserted before and after it."""
    inserted: Cell = {"uu": (INSERT_COST, INSERT), "aa": (INSERT_COST, INSERT)}
    while True:
        wider = dict(cell)
        for found in (_join(inserted, cell), _join(cell, inserted)):
            for shape, (cost, audit) in found.items():
                _add(wider, shape, cost, audit)
        if wider == cell:
            return cell
        cell = wider


def _turn(kind: str) -> Cell:
    """Cell of one turn: its role initial, upper case if truncated; ``d`` must go and ``x`` is any other role."""
    cell: Cell = {"": (DELETE_COST, DELETE)}
    role, extra = kind.lower(), TRUNCATED_COST * kind.isupper()
    if role != "d":
        for new in "ua":
            _add(cell, new + new, extra + (0 if new == role else REROLE_COST), KEEP if new == role else REROLE)
    if role == "s":
        _add(cell, "s", extra, KEEP)
    return _with_insertions(cell)


def _join_all(cells: list[Cell]) -> Cell:
    """Cell of adjacent spans, put together by halves, short spans first."""
    while len(cells) > 1:
        cells = [_join(*cells[i : i + 2]) if i + 1 < len(cells) else cells[i] for i in range(0, len(cells), 2)]
    return cells[0]


@lru_cache(maxsize=1 << 16)
def _short_span(kinds: str) -> Cell:
    return _join_all([_turn(k) for k in kinds])


def span_cell(kinds: str, short: int = 8) -> Cell:
    """Cell of a span of turns given by their kinds. Short spans recur, so their cells are remembered."""
    return _join_all([_short_span(kinds[i : i + short]) for i in range(0, len(kinds), short)])


def cheapest(cell: Cell) -> tuple[int, str, str]:
    """Cost, audit and first role of the cheapest edits that make a sound conversation."""
    cost, audit, shape = min((*cell[shape], shape) for shape in SOUND if shape in cell)
    return cost, audit, shape[:1]


def _cells(kinds: pd.Series) -> pd.Series:
    def listed(cell: Cell) -> list[dict | None]:
        return [dict(zip(("cost", "audit"), cell[shape])) if shape in cell else None for shape in SHAPES]

    return kinds.map(lambda k: listed(span_cell(k)))


def _changes(audit: str, first: str, sizes: Iterable[int]) -> Iterator[list[dict]]:
    """Per piece, the edits that change anything: the row they concern or precede, and the new role."""
    at, role = 0, first
    for size in sizes:
        row, found = 0, []
        while row < size or (at < len(audit) and audit[at] == INSERT):
            edit = audit[at]
            at += 1
            if edit != KEEP:
                found.append({"row": row, "edit": edit, "role": {"u": "user", "a": "assistant"}.get(role) if edit != DELETE else None})
            if edit != DELETE:
                role = "a" if role == "u" else "u"
            row += edit != INSERT
        yield found


def _repair(pieces: pd.Series) -> pd.DataFrame:
    """Join the cells of a conversation's pieces and read the edits off the result."""
    rows = []
    for parts in pieces:
        cells = [{s: (int(c["cost"]), c["audit"]) for s, c in zip(SHAPES, p["cells"]) if c is not None} for p in parts]
        cost, audit, first = cheapest(_join_all(cells))
        edits = _changes(audit, first, [p["n"] for p in parts])
        rows.append((cost, audit, [{"at": p["at"], "edits": found} for p, found in zip(parts, edits)]))
    return pd.DataFrame(rows, columns=["cost", "audit", "parts"])


@dataclass(frozen=True)
class Repaired:
    """``conversations`` has one row per conversation, ``turns`` the repaired turns."""

    conversations: DataFrame
    turns: DataFrame


def _kinds(first_seen: Column) -> tuple[Column, Column]:
    """The first fault of each turn, and its kind for the parser."""
    fault = F.when(F.col("blank"), "blank").when(~first_seen, "duplicate").when(~F.col("ended"), "truncated")
    role = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("x")
    kind = F.when(fault.isin("blank", "duplicate"), "d").when(fault == "truncated", F.upper(role)).otherwise(role)
    return fault, kind


def repair_conversations(conversations: DataFrame) -> Repaired:
    """Find the cheapest edits that make every conversation sound, and apply them.

    Turns are taken in the order of ``turn``, NULL first and ties by role and
    text. A turn is blank (only white space), a duplicate (role and text
    occurred before) or truncated (its last character ends no sentence); the
    first of these counts. Blank and duplicate turns must be deleted (3); any
    turn may be, or be given the role user or assistant (2), and an empty turn
    of either role may be inserted (2). A truncated turn that stays costs 1.
    Among equally cheap edits, the first in ASCII order is taken.

    ``conversations``: conv_id, gaps (missing turn numbers), blank, duplicate,
    truncated, illegal (neighbours whose roles may not follow each other), cost
    and audit (one letter per edit: Keep, Rerole, Delete, Insert). ``turns``:
    conv_id, at, before, role and text, in the order of conv_id, at, before.

    A NULL role or text reads as one space, rows without conv_id form one
    conversation, repeated rows are duplicates, other columns are ignored, and
    no rows give no rows.
    """
    rows = conversations.select(
        "conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text")
    )
    order = ["conv_id", "turn", "role", F.xxhash64("text")]
    # Numbers grow with the order; their upper bits are the partition, which is the piece.
    placed = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id()))

    last = F.substring(F.rtrim("text", F.lit(" \t\n\x0b\x0c\r")), -1, 1)
    marks = placed.select(
        "conv_id", "turn", "at", F.substring("role", 1, 1).alias("initial"),
        (last == "").alias("blank"), last.isin(".", "!", "?").alias("ended"),
        F.xxhash64("role", "text").alias("name"), F.crc32(F.col("text").cast("binary")).alias("check"),
    )
    first = marks.groupBy("conv_id", "name", "check").agg(F.min("at").alias("at")).select("at", F.lit(True).alias("new"))
    fault, kind = _kinds(F.col("new").isNotNull())
    marked = marks.join(first, "at", "left").select("conv_id", "turn", "at", "initial", fault.alias("fault"), kind.alias("kind"))

    def count(name: str) -> Column:
        return F.count_if(F.col("fault") == name).alias(name)

    pieces = marked.groupBy("conv_id", F.shiftright("at", 33).alias("piece")).agg(
        F.sort_array(F.collect_list(F.struct("at", "turn", "initial", "kind"))).alias("rows"),
        count("blank"), count("duplicate"), count("truncated"),
    )
    cells = pieces.select(
        "conv_id", "blank", "duplicate", "truncated",
        F.struct(
            F.col("rows")[0]["at"].alias("at"),
            F.size("rows").alias("n"),
            F.pandas_udf(_cells, CELLS)(F.array_join("rows.kind", "")).alias("cells"),
        ).alias("piece"),
        F.struct(F.col("rows")[0]["at"].alias("at"), *_seams("rows")).alias("seam"),
    )
    whole = cells.groupBy("conv_id").agg(
        *[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated")],
        F.sort_array(F.collect_list("seam")).alias("seams"),
        F.array_sort(F.collect_list("piece"), lambda a, b: F.when(a["at"] < b["at"], -1).otherwise(1)).alias("pieces"),
    )
    parsed = stored(whole.select(
        "conv_id", _gaps().alias("gaps"), "blank", "duplicate", "truncated", _illegal().alias("illegal"), F.pandas_udf(_repair, REPAIR)("pieces").alias("repair")
    ))
    audits = parsed.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "repair.cost", "repair.audit")

    edits = parsed.select("conv_id", F.explode("repair.parts").alias("p")).select("conv_id", F.col("p.at").alias("start"), F.posexplode("p.edits").alias("before", "e"))
    edits = edits.select("conv_id", (F.col("start") + F.col("e.row")).alias("at"), "before", "e.edit", F.col("e.role").alias("new_role"))
    changed = edits.where(F.col("edit") != INSERT).select("at", "edit", "new_role")
    kept = placed.join(changed, "at", "left").where(F.col("edit").isNull() | (F.col("edit") == REROLE))
    # Turns inserted before a row have its number and come first.
    turns = kept.select("conv_id", "at", F.lit(2**31 - 1).alias("before"), F.coalesce("new_role", "role").alias("role"), "text").unionByName(
        edits.where(F.col("edit") == INSERT).select("conv_id", "at", "before", F.col("new_role").alias("role"), F.lit("").alias("text"))
    )
    return Repaired(audits, turns)


def _seams(rows: str) -> list[Column]:
    """What a piece's ends and inner neighbours say of gaps and of roles out of order."""
    turns = F.filter(f"{rows}.turn", lambda t: t.isNotNull())
    initials = F.col(f"{rows}.initial")
    pairs = F.zip_with(initials, F.slice(initials, 2, F.size(initials)), lambda a, b: F.concat(a, b))
    return [
        F.array_min(turns).alias("low"),
        F.array_max(turns).alias("high"),
        F.size(F.array_distinct(turns)).alias("turns"),
        initials[0].alias("first"),
        F.element_at(initials, -1).alias("last"),
        F.size(F.filter(F.slice(pairs, 1, F.size(initials) - 1), lambda p: ~p.isin(*FOLLOWS))).alias("illegal"),
    ]


def _gaps() -> Column:
    # A turn number at the end of one piece and the start of the next is one.
    return F.expr("""
        coalesce(array_max(seams.high) - array_min(seams.low) + 1, 0)
        - aggregate(seams, 0L, (n, s) -> n + s.turns)
        + size(filter(seams, (s, i) -> i > 0 and s.low = array_max(slice(seams, 1, i).high)))
    """)


def _illegal() -> Column:
    follows = ", ".join(f"'{pair}'" for pair in FOLLOWS)
    return F.expr(f"""
        aggregate(seams, 0L, (n, s) -> n + s.illegal)
        + size(filter(seams, (s, i) -> i > 0 and concat(get(seams, i - 1).last, s.first) not in ({follows})))
    """)


def transcript_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's lines ``role:text``, joined by line ends, as ``conv_id, sha256``.

    Turns stream through in order, so no conversation is held in memory.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, hashed = None, None
        for batch in batches:
            ids, done = [], []
            for conv, line in zip(batch.column("conv_id").to_pylist(), batch.column("line").to_pylist()):
                if hashed is None or conv != now:
                    if hashed is not None:
                        ids.append(now)
                        done.append(hashed.hexdigest())
                    now, hashed = conv, hashlib.sha256(line.encode())
                else:
                    hashed.update(b"\n" + line.encode())
            yield pa.RecordBatch.from_arrays([pa.array(ids, batch.schema.field("conv_id").type), pa.array(done, pa.string())], ["conv_id", "sha256"])
        if hashed is not None:
            yield pa.RecordBatch.from_arrays([pa.array([now], batch.schema.field("conv_id").type), pa.array([hashed.hexdigest()])], ["conv_id", "sha256"])

    lines = turns.select("conv_id", "at", "before", F.concat("role", F.lit(":"), "text").alias("line"))
    ordered = lines.repartition("conv_id").sortWithinPartitions("conv_id", "at", "before").select("conv_id", "line")
    return ordered.mapInArrow(digest, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, sha256 string")
