"""Text clean-up as Column expressions.

Everything here is a built-in Spark expression except HTML entity decoding,
which follows the HTML5 reference table and runs Python's ``html.unescape``.
"""

from __future__ import annotations

import decimal
import html

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def url_file(url) -> Column:
    """Text after the last ``/`` (the whole text when there is none)."""
    return F.substring_index(_col(url), "/", -1)


def url_parent(url) -> Column:
    """Text before the last ``/``; NULL when there is none."""
    u = _col(url)
    return F.when(F.instr(u, "/") > 0, F.regexp_extract(u, r"(?s)^(.*)/", 1))


# Characters kept from a free-text price after commas become dots: any
# decimal digit (Unicode, as spreadsheets hold full-width and other digits),
# the dot and the minus sign.
_PRICE_DROP = r"(?U)[^\d.\-]"
_DECIMAL_TEXT = r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)$"
# Digits of other scripts and their ASCII values, in order 0 to 9:
# full-width, Arabic-Indic, extended Arabic-Indic and Devanagari.
_OTHER_DIGITS = "０１２３４５６７８９" "٠١٢٣٤٥٦٧٨٩" "۰۱۲۳۴۵۶۷۸۹" "०१२३४५६७८९"
_ASCII_DIGITS = "0123456789" * 4


def convert_price(raw, rate: float | str | decimal.Decimal = "0.0096") -> tuple[Column, Column]:
    """Amount in another currency and an error, from a free-text price.

    Every comma becomes a dot, then only digits (of any script), ``.`` and
    ``-`` are kept; full-width and other common digit forms read as their
    ASCII values.
    Nothing kept: amount and error are NULL (the cell stays as it was).
    A decimal number: it times ``rate``, rounded half up to 2 places.
    Anything else: amount NULL, error ``unparsable``.  So ``1,000`` reads
    as 1.000 and ``1,234.50`` is unparsable.
    """
    kept = F.regexp_replace(F.translate(_col(raw), ",", "."), _PRICE_DROP, "")
    ascii_kept = F.translate(kept, _OTHER_DIGITS, _ASCII_DIGITS)
    number = F.when(ascii_kept.rlike(_DECIMAL_TEXT), ascii_kept.try_cast("decimal(38,10)"))
    factor = F.lit(decimal.Decimal(str(rate)))
    amount = F.round(number * factor, 2).try_cast("decimal(18,2)")
    has_text = kept.isNotNull() & (F.length(kept) > 0)
    error = F.when(has_text & amount.isNull(), F.lit("unparsable"))
    return F.when(has_text, amount), error


@F.udf(StringType(), useArrow=False)
def unescape_html(text: str | None) -> str | None:
    """Decode named and numeric character references the way HTML5 does,
    ``&apos;`` and references without ``;`` included; invalid ones stay.

    Texts may be whole pages, so they go to Python a hundred at a time and not
    in Arrow batches of thousands."""
    return None if text is None else html.unescape(text)


def strip_bracketed(name) -> Column:
    """Remove every ``【...】`` and then trailing white space of the whole name."""
    return F.regexp_replace(F.regexp_replace(_col(name), "【.*?】", ""), r"(?U)\s+$", "")


# The place of an episode in its series: chapter and section.
_NUMBERED = r"(\d+)\.(\d+)"


def normalize_numbered_name(name) -> Column:
    """Name of a video by its place in the series: ``[1.2]--Intro.mp4`` becomes ``1-2【Intro】.mp4``.

    Whatever stands before the first ``chapter.section`` pair goes, as do
    repeated ``.mp4`` endings and a title's own ``1-2`` in front. Names without
    a pair, a title or the ending ``.mp4`` stay as they are.
    """
    n = _col(name)
    stem = F.regexp_replace(n, r"(\.mp4)+$", "")
    place = F.concat_ws("-", F.regexp_extract(stem, _NUMBERED, 1), F.regexp_extract(stem, _NUMBERED, 2))
    title = F.trim(F.regexp_replace(F.element_at(F.split(stem, _NUMBERED, 2), -1), r"^\]?-*", ""))
    title = F.regexp_replace(title, F.concat(F.lit("^"), place, F.lit(r"(?!\d)[-\s]*")), F.lit(""))
    named = F.concat(place, F.lit("【"), title, F.lit("】.mp4"))
    return F.when(n.endswith(".mp4") & stem.rlike(_NUMBERED) & (title != ""), named).otherwise(n)


def numbered_sort_key(name) -> tuple[Column, Column]:
    """``(chapter, section)`` of the first number pair as integers, NULL when absent."""
    n = _col(name)
    has = n.rlike(_NUMBERED)
    return (
        F.when(has, F.regexp_extract(n, _NUMBERED, 1).try_cast("bigint")),
        F.when(has, F.regexp_extract(n, _NUMBERED, 2).try_cast("bigint")),
    )
