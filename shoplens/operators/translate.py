"""Translation of text columns, HTML and HTML held in JSON fields.

The translator is a plain callable ``str -> str`` supplied by the caller (a
model client, a dictionary, a test double); it raises to signal a failure.
Calls are the expensive part, so every operator:

* translates each distinct text once: texts are keyed by their SHA-256, the
  key is what gets shuffled and joined, and a text repeated a million times
  costs one call;
* spreads the distinct texts over tasks by key and calls the translator on
  Arrow batches inside ``mapInPandas``;
* checkpoints the translated texts to the session's shared checkpoint folder
  before they are joined back, so a lost executor or a re-planned join never
  calls the translator again for texts already done.

HTML is split into markup and text tokens with one regular expression on the
JVM; only the non-blank text outside ``<script>``, ``<style>`` and comments is
sent for translation, and the page is put back together in token order.
"""

from __future__ import annotations

import html as html_lib
import json
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shoplens.session import ensure_checkpoint_dir

Translator = Callable[[str], str]

# Comments, whole script and style elements, any other tag (a '<' followed by
# a letter, '/', '!' or '?', closed or still open at the end), a run of text (which may hold a '<' that starts
# no tag, as in "a < b"), or a '<' that opens a tag never closed.  Together
# they cover every character.  The text run is written as an unrolled loop
# with possessive quantifiers: Java's regex engine recurses per repetition of
# a group, so "(a|b)+" over a long page would overflow the stack.
HTML_TOKEN = (
    r"(?is)<!--.*?-->|<script\b.*?</script\s*>|<style\b.*?</style\s*>"
    r"|<[a-z/!?][^<>]*+(?:>|$)|(?:[^<]|<(?![a-z/!?]))[^<]*+(?:<(?![a-z/!?])[^<]*+)*+|<"
)


def _translate_batches(translator: Translator, text_col: str) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out, err = [], []
            for text in pdf[text_col]:
                try:
                    out.append(str(translator(text)).strip())
                    err.append(None)
                except Exception as exc:  # the row keeps its text and records why
                    out.append(text)
                    err.append(f"{type(exc).__name__}: {exc}")
            yield pd.DataFrame({"_k": pdf["_k"], "_out": out, "_err": err})

    return run


def translate_texts(texts: DataFrame, text_col: str, translator: Translator, partitions: int | None = None) -> DataFrame:
    """``_k, _out, _err`` for the distinct non-NULL texts of ``text_col``.

    ``_k`` is the SHA-256 of the text, ``_out`` the trimmed translation (the
    original text when the call failed) and ``_err`` the failure, if any.
    The result is checkpointed, so it is computed once.
    """
    keyed = (
        texts.select(F.sha2(F.col(text_col), 256).alias("_k"), F.col(text_col).alias("_text"))
        .where(F.col("_text").isNotNull())
        .dropDuplicates(["_k"])
    )
    # An explicit count: AQE would otherwise coalesce a small shuffle into
    # one task and make the translator calls run one after another.
    keyed = keyed.repartition(partitions or keyed.sparkSession.sparkContext.defaultParallelism, "_k")
    done = keyed.mapInPandas(_translate_batches(translator, "_text"), "_k string, _out string, _err string")
    ensure_checkpoint_dir(done.sparkSession)
    return done.checkpoint(eager=True)


def translate_column(
    df: DataFrame,
    src: str,
    dst: str,
    translator: Translator,
    error: str = "error",
    partitions: int | None = None,
) -> DataFrame:
    """``df`` plus ``dst``, the trimmed translation of ``src``, and ``error``.

    NULL text gives ``""`` and no error.  A failed call keeps the original
    text in ``dst`` and puts the failure in ``error``.
    """
    done = translate_texts(df.select(src), src, translator, partitions)
    keyed = df.withColumn("_k", F.sha2(F.col(src), 256))
    joined = keyed.join(done, "_k", "left")
    return joined.select(
        *[F.col(c) for c in df.columns],
        F.when(F.col(src).isNull(), F.lit("")).otherwise(F.col("_out")).alias(dst),
        F.col("_err").alias(error),
    )


def _is_visible(token: Column) -> Column:
    """Whether a token is text that a reader sees: no markup and not blank."""
    markup = token.rlike(r"(?s)^<([a-zA-Z/!?]|$)")
    return ~markup & (F.trim(token, F.lit(" \t\r\n\f")) != "")


def html_tokens(df: DataFrame, key: str, html: str) -> DataFrame:
    """``key, pos, token, is_text``: the markup and text tokens of each page.

    ``is_text`` marks non-blank visible text (not inside a script, style or
    comment token).
    """
    tokens = df.select(key, F.posexplode(F.regexp_extract_all(F.col(html), F.lit(HTML_TOKEN), 0)).alias("pos", "token"))
    return tokens.withColumn("is_text", _is_visible(F.col("token")))


def _text_node_translator(translator: Translator) -> Translator:
    """The translator as applied to a raw text node: character references
    are decoded before the call and ``&``, ``<`` and ``>`` escaped after it."""

    def run(raw: str) -> str:
        return html_lib.escape(translator(html_lib.unescape(raw)), quote=False)

    return run


def translate_html(
    df: DataFrame,
    key: str,
    html: str,
    dst: str,
    translator: Translator,
    errors: str = "errors",
    partitions: int | None = None,
) -> DataFrame:
    """``df`` plus ``dst``: the HTML with each visible text node replaced by
    the translation of its trimmed text, and ``errors``: how many nodes failed.

    Markup, scripts, styles and comments are kept as they are; a failed node
    keeps its original text.  NULL HTML gives NULL.  ``key`` must identify a
    row of ``df``.
    """
    trimmed = F.trim(F.col("token"), F.lit(" \t\r\n\f"))
    texts = html_tokens(df.where(F.col(html).isNotNull()), key, html).where("is_text").select(
        key, "pos", trimmed.alias("_text")
    )
    done = translate_texts(texts, "_text", _text_node_translator(translator), partitions)
    # Only text nodes are shuffled; the markup stays in the row of its page.
    translated = (
        texts.select(key, "pos", F.sha2("_text", 256).alias("_k"))
        .join(done, "_k")
        .groupBy(key)
        .agg(
            F.collect_list(F.struct("pos", F.col("_out").alias("piece"))).alias("_translated"),
            F.count("_err").alias("_errors"),
        )
    )
    pieces = F.transform(
        F.regexp_extract_all(F.col(html), F.lit(HTML_TOKEN), 0),
        lambda token, pos: F.struct(pos.alias("pos"), F.when(~_is_visible(token), token).alias("piece")),
    )
    # Text nodes are left out of the page's own pieces and come from the translations.
    kept = F.filter(pieces, lambda x: x["piece"].isNotNull())
    in_order = F.array_sort(F.concat(kept, F.coalesce("_translated", F.array())))
    return df.join(translated, key, "left").select(
        *[F.col(c) for c in df.columns],
        F.when(F.col(html).isNotNull(), F.array_join(F.transform(in_order, lambda x: x["piece"]), "")).alias(dst),
        F.when(F.col(html).isNotNull(), F.coalesce("_errors", F.lit(0))).alias(errors),
    )


def json_string_field(col: Column | str, field: str) -> Column:
    """The text of a top-level string member of a JSON object; NULL when the
    JSON is invalid, the member is missing or it is not a string."""
    c = F.col(col) if isinstance(col, str) else col
    v = F.try_parse_json(c)
    member = F.try_variant_get(v, f"$.{field}", "variant")
    return F.when(F.schema_of_variant(member) == "STRING", F.try_variant_get(v, f"$.{field}", "string"))


@F.udf(StringType(), useArrow=False)
def set_json_field(doc: str | None, field: str, value: str | None) -> str | None:
    """``doc`` with ``value`` in member ``field``, the other members and their
    order kept; unchanged when it is no JSON object or there is no value.

    Documents may hold whole pages, so they go to Python a hundred at a time
    and not in Arrow batches of thousands."""
    if doc is None or value is None:
        return doc
    try:
        obj = json.loads(doc)
    except ValueError:
        return doc
    if not isinstance(obj, dict):
        return doc
    obj[field] = value
    return json.dumps(obj, ensure_ascii=False)


def translate_json_field(
    df: DataFrame,
    key: str,
    col: str,
    dst: str,
    translator: Translator,
    field: str = "data",
    errors: str = "errors",
    partitions: int | None = None,
) -> DataFrame:
    """``df`` plus ``dst``: each JSON object in ``col`` with the HTML in its
    string member ``field`` translated by :func:`translate_html`.

    Invalid JSON, JSON without that string member and NULL pass through
    unchanged; ``errors`` counts failed nodes (NULL when nothing was
    translated).
    """
    staged = df.withColumn("_field", json_string_field(col, field))
    translated = translate_html(staged, key, "_field", "_new", translator, errors, partitions)
    return translated.select(
        *[F.col(c) for c in df.columns],
        F.when(F.col("_new").isNull(), F.col(col)).otherwise(set_json_field(F.col(col), F.lit(field), F.col("_new"))).alias(dst),
        F.col(errors),
    )


def first_errors(df: DataFrame, order_col: str, error_col: str, k: int = 5, header_rows: int = 1) -> DataFrame:
    """One row ``errors, message``: how many rows failed, and the first ``k``
    failures in sheet order as ``Row: n, Error: e`` joined by ``'; '``.

    ``n`` is the row's line in the sheet: its 0-based position by
    ``order_col`` plus ``header_rows + 1``.  Only the ``k`` first failures are
    looked at (a distributed top-k); their positions come from one counting
    pass over the order column, with no global sort and no row numbering.
    ``message`` is NULL when nothing failed.
    """
    failed = df.where(F.col(error_col).isNotNull())
    first = failed.orderBy(order_col).limit(k).select(order_col, error_col).collect()
    values = [r[0] for r in first]
    counts = [F.count_if(F.col(order_col) < F.lit(v)).alias(f"_p{i}") for i, v in enumerate(values)]
    total = F.count_if(F.col(error_col).isNotNull()).alias("errors")
    stats = df.agg(total, *counts)
    parts = [
        F.concat(F.lit("Row: "), (F.col(f"_p{i}") + header_rows + 1).cast("string"), F.lit(", Error: "), F.lit(r[1]))
        for i, r in enumerate(first)
    ]
    message = F.concat_ws("; ", *parts) if parts else F.lit(None).cast("string")
    return stats.select("errors", message.alias("message"))
