"""Match misspelled texts with the texts that were meant.

Two texts within d edits of each other share at least one of d + 1 pieces that
one of them is cut into, moved by d characters at most. The known texts are
indexed by such pieces, and each typed text looks up the pieces it could share.
Only what meets there is compared letter by letter, so no match within the
distance is missed and few others are tried.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Piece number i of a text of length n begins at i * n div (d + 1).
_PIECES = """
transform(sequence(0, {d}), i -> struct(
    length(path) as size, i as number,
    substring(path, i * length(path) div {k} + 1, (i + 1) * length(path) div {k} - i * length(path) div {k}) as piece))
"""
_PROBES = """
flatten(transform(sequence(greatest(length(typed) - {d}, 0), length(typed) + {d}), n ->
    flatten(transform(sequence(0, {d}), i ->
        transform(
            filter(sequence(-{d}, {d}), s -> i * n div {k} + s >= 0 and (i + 1) * n div {k} + s <= length(typed)),
            s -> struct(n as size, i as number, substring(typed, i * n div {k} + s + 1, (i + 1) * n div {k} - i * n div {k}) as piece))))))
"""


def closest_paths(texts: DataFrame, targets: DataFrame, max_distance: int = 2) -> DataFrame:
    """``typed, match_id, match_path, distance``: the closest target of each distinct ``typed`` text.

    ``targets`` has ``id, path``. The distance counts insertions, deletions
    and replacements of characters; ties go to the path first in binary order,
    then to the smaller id. Texts without a target within ``max_distance`` are absent.
    """
    bounds = {"d": max_distance, "k": max_distance + 1}
    known = targets.where("path is not null").select("id", "path")
    index = known.select("id", "path", F.explode(F.expr(_PIECES.format(**bounds))).alias("p")).select("id", "path", "p.*")
    typed = texts.where("typed is not null").select("typed").distinct()
    probes = typed.select("typed", F.explode(F.array_distinct(F.expr(_PROBES.format(**bounds)))).alias("p")).select("typed", "p.*")
    met = probes.join(index, ["size", "number", "piece"]).select("typed", "id", "path").distinct()
    near = met.withColumn("distance", F.levenshtein("typed", "path", max_distance)).where("distance >= 0")
    best = near.groupBy("typed").agg(F.min(F.struct("distance", "path", "id")).alias("b"))
    return best.select("typed", F.col("b.id").alias("match_id"), F.col("b.path").alias("match_path"), "b.distance")


def match_misspelled(products: DataFrame, targets: DataFrame, max_distance: int = 2) -> DataFrame:
    """``products`` (with a column ``typed``) plus ``match_id, match_path, distance``, NULL where nothing is close."""
    return products.join(closest_paths(products, targets, max_distance), "typed", "left").select(
        *products.columns, "match_id", "match_path", "distance"
    )
