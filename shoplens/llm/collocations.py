"""Word collocations mined by joins of sorted occurrence relations.

The texts become a stored relation of word occurrences, sorted by piece of text
and position. A phrase of k words is two frequent phrases of k - 1 words at
adjacent positions of one piece, so each length follows from the one before:
merge-join the relation with itself at adjacent positions, count the groups,
keep the occurrences of frequent groups, and go on with those alone.

The relation is kept in blocks of whole texts, each with the distinct phrases
it holds. Only a block's distinct phrases with their counts are shuffled, so a
word that makes up a tenth of the corpus is one entry per block. Phrases are
counted in parts, and a block sends each part one row of packed numbers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.storage import stored
from shoplens.llm.words import Words, byte_class, hashes, mixed, words

# Marks that end a piece of text, and bytes that words consist of.
PIECE_ENDS = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
PHRASE_WORDS = byte_class((0x20, 0x20), (0x09, 0x09)) & ~PIECE_ENDS

# Words of one language that form a block, and words held before the largest block is closed.
BLOCK_WORDS = 1 << 20
HELD_WORDS = 1 << 22

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# Blocks are numbered within the partition that wrote them.
PARTITION_BLOCKS = 1 << 12

# Phrases are counted in parts of about this many occurrences, each in the memory of one task.
PART_OCCURRENCES = 1 << 22

WORD_BLOCKS = "lang string, block long, size long, seq binary, terms binary, numbers binary"
WORD_ROWS = "lang string, part long, block long, terms binary, numbers binary"
PHRASE_BLOCKS = "block long, seq binary, rows array<struct<part: long, first: long, numbers: binary>>"
DEALT_ROWS = pa.list_(pa.struct([("part", pa.int64()), ("first", pa.int64()), ("numbers", pa.binary())]))

# Rows with a block list its frequent phrases, rows with an id describe one phrase.
FREQUENT_WORDS = "block long, codes binary, id long, f long, lang string, word string"
FREQUENT_PHRASES = "block long, codes binary, id long, f long, `left` long, `right` long"


def _packed(values: np.ndarray) -> bytes:
    """Whole numbers, compressed. Bytes of equal weight lie together, so small numbers take little room."""
    planes = np.ascontiguousarray(values)[..., None].view(np.uint8).swapaxes(-1, -2).tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _unpacked(data: pa.BinaryScalar, kind: type, *rows: int) -> np.ndarray:
    """The numbers that ``_packed`` was given, in as many rows."""
    held = data.as_buffer()
    size = int.from_bytes(held[:8].to_pybytes(), "little")
    planes = np.frombuffer(pa.decompress(held[8:], size, "zstd"), np.uint8).reshape(*rows, np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.swapaxes(-1, -2)).view(kind)[..., 0]


@dataclass
class _Block:
    """Occurrences of one language gathered so far: per run its codes, distinct hashes and words."""

    seqs: list[np.ndarray] = field(default_factory=list)
    hashes: list[np.ndarray] = field(default_factory=list)
    terms: list[pa.Array] = field(default_factory=list)
    size: int = 0

    def columns(self) -> tuple[np.ndarray, pa.Array, np.ndarray]:
        """The sequence of codes (0 ends a piece), the distinct words, and how often each occurs, most frequent first."""
        _, first, code = np.unique(np.concatenate(self.hashes), return_index=True, return_inverse=True)
        at, parts = 0, []
        for seq, known in zip(self.seqs, self.hashes):
            parts.append(np.concatenate([[0], code[at : at + len(known)] + 1]).astype(np.int32)[seq])
            at += len(known)
        seq = np.concatenate(parts)
        n = np.bincount(seq, minlength=len(first) + 1)[1:]
        order = np.argsort(-n, kind="stable")
        place = np.zeros(len(order) + 1, np.int32)
        place[order + 1] = np.arange(1, len(order) + 1)
        return place[seq], pa.concat_arrays(self.terms).take(pa.array(first[order])), n[order]


def _terms(text: np.ndarray, size: np.ndarray) -> pa.LargeStringArray:
    """The words of these sizes that follow each other in ``text``."""
    ends = np.concatenate([[0], np.cumsum(size, dtype=np.int64)])
    return pa.LargeStringArray.from_buffers(len(size), pa.py_buffer(ends), pa.py_buffer(text))


def _text_of(terms: pa.LargeStringArray) -> np.ndarray:
    """The bytes of all these words, one after the other."""
    _, ends, data = terms.buffers()
    ends = np.frombuffer(ends, np.int64)
    return np.frombuffer(data, np.uint8)[ends[terms.offset] : ends[terms.offset + len(terms)]]


def _texts_of(found: Words, at: np.ndarray) -> pa.LargeStringArray:
    """The words with these numbers, in lower case."""
    start, size = found.start[at], found.end[at] - found.start[at]
    ends = np.concatenate([[0], np.cumsum(size)])
    spots = np.repeat(start - ends[:-1], size) + np.arange(ends[-1])
    return _terms(LOWER[found.data[spots]], size)


def _add_run(held: dict[str, _Block], found: Words, langs: np.ndarray, names: list[str]) -> None:
    """Add the words of a run of texts to the blocks of their languages."""
    if not len(found.start):
        return
    owner = found.owner()
    piece = np.cumsum(PIECE_ENDS[found.data])[found.start]
    opens = np.ones(len(owner), bool)
    opens[1:] = (owner[1:] != owner[:-1]) | (piece[1:] != piece[:-1])
    lang = langs[owner]
    for one in np.unique(lang):
        mine = np.flatnonzero(lang == one)
        known, first, code = np.unique(found.hash[mine], return_index=True, return_inverse=True)
        begins = opens[mine]
        seq = np.zeros(len(mine) + int(begins.sum()), np.int32)
        seq[np.arange(len(mine)) + np.cumsum(begins)] = code + 1
        block = held.setdefault(names[one], _Block())
        block.seqs.append(seq)
        block.hashes.append(known)
        block.terms.append(_texts_of(found, mine[first]))
        block.size += len(mine)


def _word_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: dict[str, _Block] = {}
    number = TaskContext.get().partitionId() * PARTITION_BLOCKS

    def close(lang: str) -> pa.RecordBatch:
        nonlocal number
        seq, terms, n = held.pop(lang).columns()
        number += 1
        if number % PARTITION_BLOCKS == 0:
            raise ValueError("too many blocks in one partition: split the input into more")
        numbers = np.stack([pc.binary_length(terms).to_numpy(), n]).astype(np.int32)
        row = [lang, number, int(n.sum()), _packed(seq), _packed(_text_of(terms)), _packed(numbers)]
        return pa.RecordBatch.from_arrays([pa.array([x]) for x in row], ["lang", "block", "size", "seq", "terms", "numbers"])

    for batch in batches:
        langs = batch.column("lang").dictionary_encode()
        codes, names = langs.indices.to_numpy(zero_copy_only=False), langs.dictionary.to_pylist()
        for found in words(batch.column("text"), PHRASE_WORDS):
            _add_run(held, found, codes[found.rows], names)
            for lang in [k for k, block in held.items() if block.size >= BLOCK_WORDS]:
                yield close(lang)
            while sum(block.size for block in held.values()) >= HELD_WORDS:
                yield close(max(held, key=lambda k: held[k].size))
    for lang in list(held):
        yield close(lang)


def _by_part(part: np.ndarray) -> tuple[np.ndarray, list[tuple[int, slice]]]:
    """The order that sorts entries by part, and each part's place in it."""
    order = np.argsort(part, kind="stable")
    part = part[order]
    first = np.flatnonzero(np.diff(part, prepend=-1))
    return order, [(int(part[low]), slice(int(low), int(high))) for low, high in zip(first, [*first[1:], len(part)])]


def _word_rows(parts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Deal the distinct words of each block to the parts that count them."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, block, terms, numbers in zip(*(batch.column(c) for c in ("lang", "block", "terms", "numbers"))):
                text, (size, n) = _unpacked(terms, np.uint8), _unpacked(numbers, np.int32, 2)
                ends = np.cumsum(size, dtype=np.int64)
                order, places = _by_part((hashes(text, ends - size, ends) % np.uint64(parts)).astype(np.int64))
                listed = _terms(text, size).take(pa.array(order))
                rows = []
                for part, at in places:
                    code = order[at]
                    own = np.stack([np.diff(code, prepend=-1), size[code], n[code]]).astype(np.int32)
                    rows.append((lang.as_py(), part, block.as_py(), _packed(_text_of(listed[at])), _packed(own)))
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], ["lang", "part", "block", "terms", "numbers"])

    return deal


def _phrase_blocks(parts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Merge-join each block with itself at adjacent positions.

    ``frequent`` lists the frequent phrases of the block; occurrences of all
    others end a piece from here on. The distinct longer phrases are dealt to
    the parts that count them: by their first part, or by both where so much
    begins with the first that it is spread over all parts.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, seq, frequent in zip(*(batch.column(c) for c in ("block", "seq", "frequent"))):
                lists = [_unpacked(codes, np.int64, 3) for codes in frequent.values]
                code = np.concatenate([np.cumsum(listed[0]) for listed in lists])
                _, ids, wide = np.concatenate(lists, axis=1)
                order = np.argsort(ids)
                code, ids, wide = code[order], ids[order], wide[order]
                seq = _unpacked(seq, np.int32)
                known = np.zeros(int(seq.max()) + 1, np.int32)
                known[code] = np.arange(1, len(code) + 1)
                held = known[seq]
                held = held[(held > 0) | (np.concatenate([[1], held[:-1]]) > 0)]
                both = np.flatnonzero((held[:-1] > 0) & (held[1:] > 0))
                if not len(both):
                    continue
                pairs, found, n = np.unique(held[both].astype(np.int64) << 32 | held[both + 1], return_inverse=True, return_counts=True)
                first, second = (pairs >> 32) - 1, (pairs & 0xFFFFFFFF) - 1
                left, right = ids[first], ids[second]
                spread = mixed(left.astype(np.uint64) + np.uint64(1)) + wide[first].astype(np.uint64) * mixed(~right.astype(np.uint64))
                order, places = _by_part((mixed(spread) % np.uint64(parts)).astype(np.int64))
                place = np.empty(len(order), np.int32)
                place[order] = np.arange(1, len(order) + 1)
                joined = np.zeros(len(held), np.int32)
                joined[both] = place[found]
                rows = []
                for part, at in places:
                    mine = order[at]
                    numbers = np.stack([np.diff(left[mine], prepend=0), right[mine], n[mine]])
                    rows.append({"part": part, "first": at.start + 1, "numbers": _packed(numbers)})
                columns = [pa.array([block.as_py()]), pa.array([_packed(joined)]), pa.array([rows], DEALT_ROWS)]
                yield pa.RecordBatch.from_arrays(columns, ["block", "seq", "rows"])

    return join


@dataclass(frozen=True)
class _Counting:
    """Finds the phrases of one part that occur ``support`` times or more.

    What begins with a phrase that occurs ``wide`` times or more is spread over all parts.
    """

    support: int
    parts: int
    wide: int

    def words(self, part: int, rows: pa.Table) -> pa.Table:
        numbers = [_unpacked(x, np.int32, 3) for x in rows["numbers"]]
        _, size, n = np.concatenate(numbers, axis=1)
        terms = _terms(np.concatenate([_unpacked(x, np.uint8) for x in rows["terms"]]), size)
        langs = rows["lang"].combine_chunks().dictionary_encode()
        lang = np.repeat(langs.indices.to_numpy(), [x.shape[1] for x in numbers])
        same = terms.dictionary_encode().indices.to_numpy().astype(np.int64) * len(langs.dictionary) + lang
        lists, first, phrases = self._frequent(part, rows["block"], [np.cumsum(x[0]) for x in numbers], same, n)
        named = {"lang": langs.dictionary.take(pa.array(lang[first])), "word": terms.take(pa.array(first)).cast(pa.string())}
        return _rows(lists, phrases | named, ["lang", "word"])

    def phrases(self, part: int, rows: pa.Table) -> pa.Table:
        numbers = [_unpacked(x, np.int64, 3) for x in rows["numbers"]]
        codes = [begin + np.arange(x.shape[1]) for begin, x in zip(rows["first"].to_pylist(), numbers)]
        left = np.concatenate([np.cumsum(x[0]) for x in numbers])
        _, right, n = np.concatenate(numbers, axis=1)
        known, second = np.unique(right, return_inverse=True)
        same = np.unique(left, return_inverse=True)[1] * len(known) + second
        lists, first, phrases = self._frequent(part, rows["block"], codes, same, n)
        return _rows(lists, phrases | {"left": pa.array(left[first]), "right": pa.array(right[first])}, ["left", "right"])

    def _frequent(
        self, part: int, blocks: pa.ChunkedArray, codes: list[np.ndarray], same: np.ndarray, n: np.ndarray
    ) -> tuple[dict, np.ndarray, dict]:
        """Frequent phrases by block, the first entry of each, and their counts. Entries of one phrase have equal ``same``.

        The most frequent phrases have the smallest ids, which pack best.
        """
        _, first, phrase = np.unique(same, return_index=True, return_inverse=True)
        f = np.zeros(len(first), np.int64)
        np.add.at(f, phrase, n)
        often = np.flatnonzero(f >= self.support)
        often = often[np.argsort(-f[often], kind="stable")]
        ids = np.full(len(f), -1)
        ids[often] = np.arange(len(often)) * self.parts + part
        lists = {"block": [], "codes": []}
        at = 0
        for block, code in zip(blocks.to_pylist(), codes):
            mine = phrase[at : at + len(code)]
            at += len(code)
            keep = np.flatnonzero(ids[mine] >= 0)
            if len(keep):
                mine = mine[keep]
                lists["block"].append(block)
                lists["codes"].append(_packed(np.stack([np.diff(code[keep], prepend=0), ids[mine], f[mine] >= self.wide])))
        return lists, first[often], {"id": pa.array(ids[often]), "f": pa.array(f[often])}


def _rows(lists: dict, phrases: dict, names: list[str]) -> pa.Table:
    """Rows for blocks, then rows for phrases; each leaves the other's columns empty."""
    listed = pa.table({"block": pa.array(lists["block"], pa.int64()), "codes": pa.array(lists["codes"], pa.binary())})
    return pa.concat_tables([listed, pa.table(phrases)], promote_options="default").select(["block", "codes", "id", "f", *names])


def _keep_frequent(blocks: DataFrame, frequent: DataFrame) -> DataFrame:
    """Give every block the codes of its frequent phrases; blocks without any go.

    The lists grow with the corpus, so they are never broadcast.
    """
    lists = frequent.where("block is not null").groupBy("block").agg(F.collect_list("codes").alias("frequent"))
    return blocks.select("block", "seq").join(lists.hint("merge"), "block")


def _longer_phrases(frequent: DataFrame, shorter: DataFrame) -> DataFrame:
    """Frequent phrases with their words and the counts of both parts of every cut.

    ``heads[j]`` counts the first j + 1 words and ``tails[j]`` the rest.
    """
    left = shorter.select(*[F.col(c).alias(f"l_{c}") for c in ("id", "lang", "f", "words", "heads")])
    right = shorter.select(*[F.col(c).alias(f"r_{c}") for c in ("id", "f", "words", "tails")])
    own = frequent.where("id is not null").select("id", "f", "left", "right")
    return own.join(left, F.col("left") == F.col("l_id")).join(right, F.col("right") == F.col("r_id")).select(
        F.col("l_lang").alias("lang"),
        "id",
        "f",
        F.concat("l_words", F.slice("r_words", -1, 1)).alias("words"),
        F.concat("l_heads", F.array("l_f")).alias("heads"),
        F.concat(F.array("r_f"), "r_tails").alias("tails"),
        "left",
        "right",
    )


def mine_collocations(docs: DataFrame, support: int = 100, longest: int = 5, top: int = 2000) -> DataFrame:
    """The phrases of each language that hold together most.

    Texts are lower-cased (A-Z), split into pieces at punctuation and line
    ends, and those into words at spaces and tabs. Phrases of 2 to ``longest``
    words that occur ``support`` times or more within pieces are candidates.
    Cut after its first words, a phrase has the score
    floor(1000 * a * n / (l * r)), with ``a``, ``l`` and ``r`` the counts of the
    phrase and its two parts and ``n`` the words of the language; the cut with
    the lowest score counts, the shortest first part among equals. A candidate
    that only ever occurs inside one longer candidate is left out.

    Reads ``lang`` and ``text``; other columns are ignored. A NULL text is
    empty, a NULL language is ``und``, repeated rows count each time, and no
    rows give no phrases. Returns the ``top`` phrases per language as ``lang,
    rank, phrase, a, l, r, n, score``, ties by count and then by phrase.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").where("text is not null")
    blocks = stored(texts.mapInArrow(_word_blocks, WORD_BLOCKS))
    sizes = stored(blocks.groupBy("lang").agg(F.sum("size").alias("size")))
    parts = (sizes.agg(F.sum("size")).first()[0] or 0) // PART_OCCURRENCES + 1
    counting = _Counting(support, parts, PART_OCCURRENCES // 4)

    def count_words(part: tuple[pa.Scalar], rows: pa.Table) -> pa.Table:
        return counting.words(part[0].as_py(), rows)

    def count_phrases(part: tuple[pa.Scalar], rows: pa.Table) -> pa.Table:
        return counting.phrases(part[0].as_py(), rows)

    dealt = blocks.select("lang", "block", "terms", "numbers").mapInArrow(_word_rows(parts), WORD_ROWS)
    frequent = stored(dealt.groupBy("part").applyInArrow(count_words, FREQUENT_WORDS))
    none = F.array().cast("array<long>")
    phrases = frequent.where("id is not null").select(
        "lang", "id", "f", F.array("word").alias("words"), none.alias("heads"), none.alias("tails")
    )
    levels = []
    for _ in range(2, longest + 1):
        blocks = stored(_keep_frequent(blocks, frequent).mapInArrow(_phrase_blocks(parts), PHRASE_BLOCKS))
        dealt = blocks.select("block", F.inline("rows"))
        frequent = stored(dealt.groupBy("part").applyInArrow(count_phrases, FREQUENT_PHRASES))
        phrases = stored(_longer_phrases(frequent, phrases))
        levels.append(phrases)

    candidates = None
    for level, longer in zip(levels, [*levels[1:], None]):
        if longer is not None:
            # Whatever holds a phrase as often as it occurs also does so with one word more.
            holds = longer.select(F.explode(F.array("left", "right")).alias("id"), F.col("f").alias("in_longer"))
            level = level.join(holds.groupBy("id").agg(F.max("in_longer").alias("in_longer")), "id", "left")
            level = level.where("in_longer is null or in_longer < f")
        part = level.select("lang", "words", "f", "heads", "tails")
        candidates = part if candidates is None else candidates.unionByName(part)
    return _ranked(candidates.join(sizes, "lang"), top)


def _ranked(candidates: DataFrame, top: int) -> DataFrame:
    """Score every candidate by its weakest cut and keep the best of each language."""
    # Both products may pass 64 bits, so they are decimals without fraction.
    score = "(cast(1000 * f as decimal(19, 0)) * cast(size as decimal(18, 0))) div (cast(h as decimal(19, 0)) * cast(t as decimal(18, 0)))"
    cuts = F.expr(
        "transform(arrays_zip(heads, tails), (c, i) -> named_struct('score', "
        + score.replace("cast(h ", "cast(c.heads ").replace("cast(t ", "cast(c.tails ")
        + ", 'cut', i, 'l', c.heads, 'r', c.tails))"
    )
    scored = candidates.select(
        "lang",
        F.array_join("words", " ").alias("phrase"),
        F.col("f").alias("a"),
        F.array_min(cuts).alias("cut"),
        F.col("size").alias("n"),
    )
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (
        scored.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= top)
        .select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    )
