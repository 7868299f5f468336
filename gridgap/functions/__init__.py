"""Column -> Column helpers built only from Spark's own functions."""

from gridgap.functions.cleaning import (
    blank_to_null,
    delimited,
    non_blank,
    normalized_city,
    pricing_class,
    title_case,
    zip5,
)
from gridgap.functions.numbers import coalesce_zero, growth_pct, guarded_ratio, port_total
from gridgap.functions.time import as_date, iso_instant, year_of

__all__ = [
    "as_date",
    "blank_to_null",
    "coalesce_zero",
    "delimited",
    "growth_pct",
    "guarded_ratio",
    "iso_instant",
    "non_blank",
    "normalized_city",
    "port_total",
    "pricing_class",
    "title_case",
    "year_of",
    "zip5",
]
