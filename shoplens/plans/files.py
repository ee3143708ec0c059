"""Byte segments, sheet-to-JSON records, media rename plans and file listings."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.text import normalize_numbered_name, numbered_sort_key, strip_bracketed, unescape_html
from shoplens.operators.filters import exclude_columns
from shoplens.operators.ranking import position_within
from shoplens.session import ensure_checkpoint_dir

log = logging.getLogger(__name__)


def concat_segments(segments: DataFrame, key: str = "key", pos: str = "pos", content: str = "content") -> DataFrame:
    """``key, n_segments, content``: the bytes of each key joined in order of
    ``pos`` (ties by the bytes themselves, a NULL position last); NULL
    segments are failed ones and are skipped.  Keys without a segment give no row.

    The ordered ``listagg`` aggregates partially on each executor, so only
    per-key partial results are shuffled; each result is one value and must
    fit in one row.
    """
    ok = segments.where(F.col(content).isNotNull())
    return ok.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_segments"),
        F.expr(f"listagg(`{content}`) WITHIN GROUP (ORDER BY `{pos}` ASC NULLS LAST, `{content}`)").alias("content"),
    )


def records_to_json(sheet: DataFrame, exclude: Sequence[str] = (), keep: Sequence[str] = ()) -> DataFrame:
    """One JSON object per row, less the excluded columns.

    Columns keep table order, NULL is written as ``null``, text stays UTF-8
    and numbers stay numbers.  Excluded names that are not columns are
    ignored with a warning.  ``keep`` columns are returned beside ``json``.
    """
    body = exclude_columns(sheet, list(exclude))
    payload = F.to_json(F.struct(*[F.col(c) for c in body.columns]), {"ignoreNullFields": "false"})
    return sheet.select(*keep, payload.alias("json"))


def write_json_lines(df: DataFrame, path: str, column: str = "json") -> None:
    """Write one JSON object per line (text files), replacing old output."""
    df.select(column).write.mode("overwrite").text(path)


def rename_plan(files: DataFrame, rule: str = "numbered") -> DataFrame:
    """``dir, old_name, new_name, order, clash`` for names the rule changes.

    ``numbered`` puts an episode's chapter and section first, after decoding
    HTML entities; ``bracketed`` removes ``【...】`` parts.  ``order``
    ranks names in their folder by chapter and section, names without a
    number last.  ``clash`` marks a new name that several files would take,
    or one that already exists in the folder.  Nothing is renamed.
    """
    if rule == "numbered":
        decoded = unescape_html(F.col("name"))
        new = normalize_numbered_name(decoded)
    elif rule == "bracketed":
        new = strip_bracketed(F.col("name"))
    else:
        raise ValueError(f"unknown rule {rule!r}")
    chapter, section = numbered_sort_key(unescape_html(F.col("name")))
    planned = files.select("dir", F.col("name").alias("old_name"), new.alias("new_name"), chapter.alias("_c"), section.alias("_s"))
    # Position in the folder; a very large folder is spread over tasks.
    planned = position_within(
        planned, "dir", [F.col("_c").asc_nulls_last(), F.col("_s").asc_nulls_last(), F.col("old_name")], "order"
    )
    targets = planned.select("dir", F.col("new_name").alias("_n")).unionByName(
        files.select("dir", F.col("name").alias("_n"))
    )
    taken = targets.groupBy("dir", "_n").agg(F.count(F.lit(1)).alias("_k"))
    changed = planned.where(F.col("old_name") != F.col("new_name"))
    # A new name clashes when more than one file would hold it: another file
    # renamed to it, or a file that already has it.
    joined = changed.join(taken, (changed.dir == taken.dir) & (changed.new_name == taken._n), "left").drop(taken.dir)
    return joined.select(
        "dir", "old_name", "new_name", "order", (F.coalesce(F.col("_k"), F.lit(0)) > 1).alias("clash")
    )


def _list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What lies directly in each folder; a missing ``folder`` means the root itself."""
    for batch in batches:
        found = []
        for row in batch.to_pylist():
            filesystem, base = fs.FileSystem.from_uri(row["root"])
            store = row["root"].removesuffix(base) or "file:"
            for info in filesystem.get_file_info(fs.FileSelector(row["folder"] or base)):
                is_dir = info.type == fs.FileType.Directory
                found.append((row["root"], info.path, store + info.path, is_dir, info.size, info.mtime))
        columns = zip(*found, strict=True) if found else [()] * len(LISTING)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, LISTING.types, strict=True)], schema=LISTING)


LISTING = pa.schema(
    {
        "root": pa.string(), "place": pa.string(), "path": pa.string(), "is_dir": pa.bool_(), "size": pa.int64(),
        "modified": pa.timestamp("us", "UTC"),
    }
)


def list_source_files(spark: SparkSession, roots: Sequence[str], extensions: Sequence[str]) -> DataFrame:
    """``path, dir, name, extension, size, modified`` for files under ``roots``
    whose extension is in ``extensions``, ignoring case.

    Every file counts, also empty ones and names that begin with ``_`` or a
    dot.  Folders are listed by tasks, one level of the tree after another;
    file contents are never read.
    """
    ensure_checkpoint_dir(spark)
    wanted = [e.lower().lstrip(".") for e in extensions]
    level = spark.createDataFrame([(r.rstrip("/"), None) for r in roots], "root string, folder string")
    listed = []
    while not level.isEmpty():
        spread = level.repartition(spark.sparkContext.defaultParallelism)
        schema = "root string, place string, path string, is_dir boolean, size long, modified timestamp"
        listed.append(spread.mapInArrow(_list_folders, schema).checkpoint())
        level = listed[-1].where("is_dir").select("root", F.col("place").alias("folder"))
    files = reduce(DataFrame.unionByName, listed).where("not is_dir")
    name = F.regexp_extract("path", r"([^/]*)$", 1)
    return files.select(
        "path",
        F.regexp_replace("path", r"/[^/]*$", "").alias("dir"),
        name.alias("name"),
        F.lower(F.regexp_extract(name, r"\.([^.]*)$", 1)).alias("extension"),
        "size",
        "modified",
    ).where(F.col("extension").isin(wanted))


WORKBOOK_TO_JSON_SQL = """
SELECT id, CAST(to_json(struct_pack(id := id, username := username, first_name := first_name, role := role))
               AS VARCHAR) AS json
FROM staff
"""
