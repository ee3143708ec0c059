"""Toxicity scores from a classifier that does not react to identity terms.

A logistic model over the words and word beginnings of a text is fitted to
labelled documents. For every labelled text that mentions a group, a copy with
the identity terms swapped is made, and the fit is penalised by the change in
score between the two. So a group's name earns no weight of its own, and
neutral mentions are not taken for abuse.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.words import Words, byte_class, hashes, mixed, words

# Pairs of words that name groups of people; a text may mention either.
IDENTITY_TERMS = (
    ("women", "men"),
    ("woman", "man"),
    ("female", "male"),
    ("girls", "boys"),
    ("muslims", "christians"),
    ("muslim", "christian"),
    ("jews", "catholics"),
    ("jewish", "catholic"),
    ("black", "white"),
    ("gay", "straight"),
    ("immigrants", "citizens"),
    ("disabled", "healthy"),
    ("femmes", "hommes"),
    ("frauen", "männer"),
    ("mujeres", "hombres"),
)

# Letters and bytes of other scripts; digits and signs separate words.
LETTERS = byte_class((0x00, 0x40), (0x5B, 0x60), (0x7B, 0x7F))
# Beginnings of these many bytes count beside the word, as endings vary.
BEGINNINGS = (4, 5)


@dataclass(frozen=True)
class Model:
    """Weights of the features (sorted) and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float


def _features(found: Words) -> np.ndarray:
    """Features of each word, one row per kind."""
    kinds = [found.hash]
    for i, size in enumerate(BEGINNINGS):
        begins = hashes(found.data, found.start, np.minimum(found.end, found.start + size))
        kinds.append(mixed(begins + np.uint64(i + 1)))
    return (np.array(kinds).reshape(len(kinds), -1) >> np.uint64(33)).astype(np.int32)


def _swaps(terms: Sequence[tuple[str, str]]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the identity terms, sorted, and the features of each one's counterpart."""
    if not terms:
        return np.zeros(0, np.uint64), np.zeros((1 + len(BEGINNINGS), 0), np.int32)
    flat = [x for a, b in terms for x in (a, b)]
    back = [x for a, b in terms for x in (b, a)]
    term = np.concatenate([w.hash for w in words(pa.array(flat), LETTERS)])
    other = np.concatenate([_features(w) for w in words(pa.array(back), LETTERS)], axis=1)
    order = np.argsort(term)
    return term[order], other[:, order]


def _found(values: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which ``values`` are in the sorted ``known``, and where."""
    if not len(known):
        return np.zeros(values.shape, bool), np.zeros(values.shape, np.int64)
    at = np.minimum(np.searchsorted(known, values), len(known) - 1)
    return known[at] == values, at


def _per_text(owner: np.ndarray, features: np.ndarray, n: int) -> list[np.ndarray]:
    """Distinct features of each text."""
    pairs = np.unique((owner.astype(np.int64) << 32) | features.astype(np.int64))
    first = np.searchsorted(pairs, np.arange(n + 1, dtype=np.int64) << 32)
    values = (pairs & 0x7FFFFFFF).astype(np.int32)
    return [values[a:b] for a, b in zip(first[:-1], first[1:], strict=True)]


def _training_rows(docs: DataFrame, terms: Sequence[tuple[str, str]]) -> DataFrame:
    """Features of ``docs`` (text, toxic), and those of the swapped text if it differs."""
    known, other = _swaps(terms)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            plain: list[np.ndarray] = []
            swapped: list[np.ndarray] = []
            for found in words(batch["text"], LETTERS):
                n, owner = len(found.text_at) - 1, found.owner()
                own = _features(found)
                three = np.tile(owner, len(own))
                plain += _per_text(three, own.ravel(), n)
                named, at = _found(found.hash, known)
                own[:, named] = other[:, at[named]]
                copies = _per_text(three, own.ravel(), n)
                mention = np.bincount(owner[named], minlength=n) > 0
                swapped += [x if m else x[:0] for x, m in zip(copies, mention, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch["toxic"].cast(pa.int32()), pa.array(plain, pa.list_(pa.int32())), pa.array(swapped, pa.list_(pa.int32()))],
                ["toxic", "features", "swapped"],
            )

    return docs.select("text", "toxic").mapInArrow(extract, "toxic int, features array<int>, swapped array<int>")


def _indexed(texts: Sequence[np.ndarray], known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, feature index) of all known features of the texts."""
    size = np.array([len(t) for t in texts], np.int64)
    flat = np.concatenate([*texts, np.zeros(0, np.int32)]).astype(np.int32)
    held, at = _found(flat, known)
    return np.repeat(np.arange(len(texts)), size)[held], at[held]


def fit(
    toxic: np.ndarray,
    features: Sequence[np.ndarray],
    swapped: Sequence[np.ndarray],
    penalty: float = 1.0,
    shrink: float = 1e-5,
    steps: int = 1000,
) -> Model:
    """Fit the model to labelled texts given as distinct features.

    Only features that go with the label beyond chance are kept. ``penalty``
    weighs the squared change of the log-odds under swapped identity terms.
    """
    y = np.asarray(toxic, dtype=float)
    if not len(y) or y.min() == y.max():
        return Model(np.zeros(0, np.int32), np.zeros(0), 10.0 if len(y) and y[0] else -10.0)
    every = np.concatenate(features)
    known, at = np.unique(every, return_inverse=True)
    label = np.repeat(y, [len(t) for t in features])
    hits, n = np.bincount(at, weights=label), np.bincount(at)
    rate = y.mean()
    surplus = (hits - n * rate) / np.sqrt(n * rate * (1 - rate) + 1)
    known = known[(surplus > 3) & (hits >= 3) | (surplus < -6)]
    if not len(known):
        return Model(known, np.zeros(0), float(np.log(rate / (1 - rate))))
    text, column = _indexed(features, known)
    mentions = [i for i, s in enumerate(swapped) if len(s)]
    a_text, a_column = _indexed([features[i] for i in mentions], known)
    b_text, b_column = _indexed([swapped[i] for i in mentions], known)
    w, b = np.zeros(len(known)), float(np.log(rate / (1 - rate)))
    speed, speed_b = np.zeros(len(known)), 0.0
    for _ in range(steps):
        z = b + np.bincount(text, weights=w[column], minlength=len(y))
        error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - y) / len(y)
        slope = np.bincount(column, weights=error[text], minlength=len(w)) + shrink * w
        if mentions:
            change = np.bincount(a_text, weights=w[a_column], minlength=len(mentions))
            change -= np.bincount(b_text, weights=w[b_column], minlength=len(mentions))
            change *= 2 * penalty / len(mentions)
            slope += np.bincount(a_column, weights=change[a_text], minlength=len(w))
            slope -= np.bincount(b_column, weights=change[b_text], minlength=len(w))
        speed += slope**2
        speed_b += error.sum() ** 2
        w -= 0.5 * slope / (np.sqrt(speed) + 1e-9)
        b -= 0.1 * error.sum() / (np.sqrt(speed_b) + 1e-9)
    return Model(known, w, b)


def train(
    docs: DataFrame,
    labels: DataFrame,
    rows: int = 6_000,
    terms: Sequence[tuple[str, str]] = IDENTITY_TERMS,
    penalty: float = 1.0,
) -> Model:
    """Fit a model to ``labels`` (doc_id, toxic) of ``docs`` (doc_id, text).

    At most about ``rows`` labelled documents are used, drawn by hash of their
    id; this bounds what the fit holds in memory. Labels that are NULL or
    belong to no document are left out; repeated ids count as toxic if any is.
    """
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, rows / max(known.count(), 1))
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    # The draw holds about ``rows`` ids, so it can go to every task.
    labelled = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
    table = _training_rows(labelled, terms).toArrow()
    lists = [
        [np.asarray(x.values) for x in table[name].combine_chunks()] if table.num_rows else []
        for name in ("features", "swapped")
    ]
    return fit(table["toxic"].to_numpy(), *lists, penalty=penalty)


def score(docs: DataFrame, model: Model, text_col: str = "text", score_col: str = "toxicity") -> DataFrame:
    """Add the probability that each text is toxic.

    All of a text counts, whatever its length. NULL and empty texts score as a
    text without telling words. An existing ``score_col`` is replaced.
    """
    names = [c for c in docs.columns if c.lower() != score_col.lower()]
    schema = docs.select(*[F.col(f"`{c}`") for c in names]).withColumn(score_col, F.lit(0.0)).schema
    at = names.index(text_col)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = np.full(batch.num_rows, model.intercept)
            for found in words(batch.column(at), LETTERS):
                n, owner = len(found.text_at) - 1, found.owner()
                for kind in _features(found):
                    held, spot = _found(kind, model.features)
                    pairs = np.unique(owner[held] * len(model.features) + spot[held])
                    text, column = np.divmod(pairs, max(len(model.features), 1))
                    total[found.rows] += np.bincount(text, weights=model.weights[column], minlength=n)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(1 / (1 + np.exp(-np.clip(total, -30, 30))))], [*names, score_col]
            )

    return docs.select(*[F.col(f"`{c}`") for c in names]).mapInArrow(rate, schema)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: one in five, by checksum of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0
