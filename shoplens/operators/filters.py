"""Row filters and projections shared by the reports.

Each filter compares bare columns with typed literals so that Catalyst can
push it into the Parquet scan.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


def is_live(col: Column | str = "record_status", truthy: bool = False) -> Column:
    """Soft-delete test: ``= 1``, or any non-zero value when ``truthy``.

    NULL is never live.
    """
    c = F.col(col) if isinstance(col, str) else col
    return (c != 0) if truthy else (c == 1)


# Channel letters in serial numbers: sales orders carry D (trader) or G
# (terminal), purchases C (trader) or Z (terminal).
ORDER_CHANNEL_LETTERS = {"trader": "D", "terminal": "G"}
PURCHASE_CHANNEL_LETTERS = {"trader": "C", "terminal": "Z"}


def channels_of(sn: Column | str, letters: Mapping[str, str]) -> Column:
    """Array of the channels whose letter occurs in ``sn``, ignoring case.

    A serial with both letters belongs to both channels; NULL to none.
    """
    c = F.col(sn) if isinstance(sn, str) else sn
    tagged = [F.when(c.ilike(f"%{letter}%"), F.lit(name)) for name, letter in letters.items()]
    return F.filter(F.array(*tagged), lambda x: x.isNotNull())


def with_channel(df: DataFrame, sn: str, letters: Mapping[str, str], name: str = "channel") -> DataFrame:
    """One row per channel the serial belongs to (rows with none are dropped).

    The explode runs inside the scan's stage, so both channels come from one
    pass over the data.
    """
    return df.withColumn(name, F.explode(channels_of(sn, letters)))


def exclude_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop the named columns; unknown names are ignored with a warning."""
    unknown = [n for n in names if n not in df.columns]
    if unknown:
        log.warning("columns not found, ignored: %s", ", ".join(unknown))
    return df.drop(*[n for n in names if n in df.columns])
