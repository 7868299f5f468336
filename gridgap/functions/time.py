"""Typing of date and instant text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridgap.functions.cleaning import ColumnLike, blank_to_null


def iso_instant(c: ColumnLike) -> Column:
    """UTC instant of ISO-8601 text; 'Z' and offsets such as -05:00 are honoured.

    '' gives NULL. Malformed text raises under ANSI casting, which fails a load
    instead of silently storing NULL.
    """
    return blank_to_null(c).cast("timestamp")


def as_date(c: ColumnLike) -> Column:
    """YYYY-MM-DD text as a date; '' gives NULL."""
    return blank_to_null(c).cast("date")


def year_of(c: ColumnLike) -> Column:
    return F.year(c if isinstance(c, Column) else F.col(c))
