"""Category tree and product resolution.

The category table is a fixed-size dimension (a few hundred nodes), so it is
broadcast wherever it is joined; products, variants and their link lists
grow with the data and are joined by shuffle or left to AQE.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.filters import is_live

PATH_SEPARATOR = " > "


def root_id_expr(id_col: str = "id", parent_col: str = "parent_id", path_col: str = "path"):
    """The node itself when its parent is 0, else the integer before the
    first comma of its path (NULL when that text is not an integer)."""
    first = F.substring_index(F.col(path_col), ",", 1)
    return F.when(F.col(parent_col) == 0, F.col(id_col)).otherwise(first.try_cast("bigint"))


def root_category(category: DataFrame) -> DataFrame:
    """One row per category: ``id, root_id, root_name``.

    ``root_id`` is computed from the node alone; ``root_name`` is the name of
    the category with that id, NULL if there is none.  Status plays no part.
    """
    nodes = category.select("id", root_id_expr().alias("root_id"))
    names = category.select(F.col("id").alias("_rid"), F.col("name").alias("root_name"))
    return nodes.join(names, nodes.root_id == names._rid, "left").select("id", "root_id", "root_name")


def category_roots(category: DataFrame) -> DataFrame:
    """``category_id -> root_id, root_name`` where the root row exists.

    Used by the profit legs, which group by the id of the root row found, so a
    root that points at a missing node comes out as NULL.
    """
    nodes = category.select(F.col("id").alias("category_id"), root_id_expr().alias("_raw"))
    roots = category.select(F.col("id").alias("root_id"), F.col("name").alias("root_name"))
    return nodes.join(roots, nodes._raw == roots.root_id, "left").select(
        "category_id", "root_id", "root_name"
    )


def spu_category_links(spu: DataFrame) -> DataFrame:
    """Live category links of products: ``spu_id, category_id`` (repeats kept)."""
    return (
        spu.select(F.col("id").alias("spu_id"), F.explode("categories").alias("c"))
        .where(is_live(F.col("c.record_status")))
        .select("spu_id", F.col("c.category_id").alias("category_id"))
    )


def sku_goods_links(sku: DataFrame) -> DataFrame:
    """Live listing links of variants: ``goods_id, sku_id, spu_id`` (repeats kept)."""
    return (
        sku.select(F.col("id").alias("sku_id"), "spu_id", F.explode("goods").alias("g"))
        .where(F.col("g.link_status") == 1)
        .select(F.col("g.goods_id").alias("goods_id"), "sku_id", "spu_id")
    )


def sku_category_fanout(sku: DataFrame, spu: DataFrame, category: DataFrame) -> DataFrame:
    """``sku_id, spu_id, category_id, root_id, root_name``: one row per live
    category link of the variant's product.  Variant and product status is
    not checked; a variant whose product is missing has no rows."""
    spu_ids = spu.select(F.col("id").alias("spu_id"))
    links = spu_category_links(spu)
    variants = sku.select(F.col("id").alias("sku_id"), "spu_id").join(spu_ids, "spu_id")
    return (
        variants.join(links, "spu_id")
        .join(category_roots(category), "category_id", "left")
        .select("sku_id", "spu_id", "category_id", "root_id", "root_name")
    )


def goods_category_fanout(sku: DataFrame, spu: DataFrame, category: DataFrame) -> DataFrame:
    """``goods_id, sku_id, spu_id, category_id, root_id, root_name``: every
    live path from a listing to a category.

    One row per (live goods link, live category link) pair; repeated pairs
    stay repeated because each counts in full when sales are attributed.
    """
    spu_ids = spu.select(F.col("id").alias("spu_id"))
    links = spu_category_links(spu)
    goods = sku_goods_links(sku).join(spu_ids, "spu_id")
    return (
        goods.join(links, "spu_id")
        .join(category_roots(category), "category_id", "left")
        .select("goods_id", "sku_id", "spu_id", "category_id", "root_id", "root_name")
    )


def english_name(name_i18n: str = "name_i18n"):
    """The ``en`` member of a JSON name object, NULL unless it is a string."""
    v = F.expr(f"try_parse_json({name_i18n})")
    member = F.expr(f"variant_get(try_parse_json({name_i18n}), '$.en')")
    return F.when(
        v.isNotNull() & (F.expr(f"schema_of_variant(variant_get(try_parse_json({name_i18n}), '$.en'))") == "STRING"),
        member.cast("string"),
    )


_PATHS_SQL = """
WITH RECURSIVE walk(id, path, depth) AS (
  SELECT id, name, 1 FROM {nodes} WHERE parent_id = 0
  UNION ALL
  SELECT n.id, concat(w.path, {sep}, n.name), w.depth + 1
  FROM {nodes} n JOIN walk w ON n.parent_id = w.id
)
SELECT id, path, CAST(depth AS INT) AS depth FROM walk
"""


def category_paths(category: DataFrame, sep: str = PATH_SEPARATOR) -> DataFrame:
    """Root-to-node English name paths: ``id, path, depth``.

    Roots have ``parent_id = 0``.  Nodes not reachable from a root (orphans,
    cycles) are absent.  A NULL name makes the path of its whole subtree
    NULL, because ``concat`` propagates NULL.  Names are not trimmed.

    The walk is a recursive CTE, one step per tree level.  Spark stops a
    recursion after ``spark.sql.cteRecursionLevelLimit`` levels (100) and
    ``spark.sql.cteRecursionRowLimit`` rows (1,000,000); raise those settings
    for deeper or larger trees.
    """
    spark = category.sparkSession
    nodes = category.select("id", "parent_id", english_name().alias("name"))
    quoted = "'" + sep.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return spark.sql(_PATHS_SQL.replace("{sep}", quoted), nodes=nodes)


def unreachable_categories(category: DataFrame, paths: DataFrame) -> DataFrame:
    """Side output of :func:`category_paths`: nodes no root reaches."""
    return category.join(paths.select("id"), "id", "left_anti")


def path_segments(df: DataFrame, key: str, path: str, sep: str = PATH_SEPARATOR) -> DataFrame:
    """``key, pos, seg``: segments of a path counted from the leaf (pos 0)."""
    return df.select(
        key, F.posexplode(F.reverse(F.split(F.col(path), _regex_quote(sep)))).alias("pos", "seg")
    )


def _regex_quote(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() and ch != " " else ch for ch in text)


def best_path_match(
    inputs: DataFrame,
    targets: DataFrame,
    input_key: str = "input_id",
    input_path: str = "input_path",
    sep: str = PATH_SEPARATOR,
) -> DataFrame:
    """Best target path for each input path.

    ``targets`` has ``id, path``.  The score of a pair is the number of
    positions, counted from the leaf, where both paths have the same segment;
    gaps are allowed, so this is not a common suffix.  The best target has
    the highest score, ties going to the path first in binary order, then the
    smaller id.  Score 0 is no match.

    Only pairs sharing a segment at some position are ever formed: segments
    are exploded on both sides and equi-joined on ``(pos, seg)``.  Distinct
    input paths are matched once and joined back.  The target side is the
    category tree, a small dimension: Spark broadcasts it while its measured
    size allows and falls back to a shuffle join if the tree ever grows.

    Returns the input rows with ``match_id, match_path, score``.
    """
    distinct_paths = inputs.select(F.col(input_path).alias("_p")).where(F.col("_p").isNotNull()).distinct()
    left = path_segments(distinct_paths, "_p", "_p", sep)
    right = targets.where(F.col("path").isNotNull()).select(
        F.col("id").alias("_tid"),
        F.col("path").alias("_tpath"),
        F.posexplode(F.reverse(F.split(F.col("path"), _regex_quote(sep)))).alias("pos", "seg"),
    )
    pairs = (
        left.join(right, ["pos", "seg"])
        .groupBy("_p", "_tid", "_tpath")
        .agg(F.count(F.lit(1)).cast("int").alias("score"))
    )
    # Highest score first, then the path in binary order, then the smaller id.
    best = pairs.groupBy("_p").agg(
        F.min(F.struct((-F.col("score")).alias("neg"), F.col("_tpath").alias("path"), F.col("_tid").alias("id"))).alias("b")
    )
    best = best.select(
        "_p",
        F.col("b.id").alias("match_id"),
        F.col("b.path").alias("match_path"),
        (-F.col("b.neg")).alias("score"),
    )
    out = inputs.join(best, inputs[input_path] == best._p, "left").drop("_p")
    return out.withColumn("score", F.coalesce(F.col("score"), F.lit(0)))
