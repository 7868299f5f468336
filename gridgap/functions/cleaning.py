"""Text cleaning: blank handling, list flattening, labels and codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: ColumnLike) -> Column:
    """Exactly '' becomes NULL; whitespace-only text is kept as it is."""
    return F.nullif(_col(c), F.lit(""))


def delimited(values: ColumnLike, sep: str = ",") -> Column:
    """Join a list in its order; a NULL or empty list gives NULL, not ''."""
    arr = _col(values)
    return F.when(F.size(arr) > 0, F.array_join(arr, sep))


def non_blank(c: ColumnLike) -> Column:
    """True when the text has a character other than a space (NULL is blank)."""
    return F.coalesce(F.length(F.trim(_col(c))) > 0, F.lit(False))


def title_case(c: ColumnLike) -> Column:
    """Upper-case a letter at the start or after a space, lower-case the rest.

    Only a space starts a word: hyphens, apostrophes and tabs do not.
    """
    return F.initcap(_col(c))


def normalized_city(c: ColumnLike) -> Column:
    """City label that merges case and space-padding variants.

    Leading and trailing spaces are stripped (tabs stay); blank or NULL gives
    NULL so the caller can drop the row.
    """
    trimmed = F.trim(_col(c))
    return F.when(F.length(trimmed) > 0, title_case(trimmed))


def zip5(c: ColumnLike) -> Column:
    """First five characters when they are five ASCII digits, else NULL."""
    head = F.substring(_col(c), 1, 5)
    return F.when(head.rlike("^[0-9]{5}$"), head)


def pricing_class(c: ColumnLike) -> Column:
    """Classify free-text pricing as 'unknown', 'free' or 'priced'.

    NULL, '' and all-space text are unknown; text starting with 'free' in any
    case after trimming spaces is free; anything else posts a price.
    """
    trimmed = F.trim(_col(c))
    return (
        F.when(trimmed.isNull() | (F.length(trimmed) == 0), F.lit("unknown"))
        .when(F.lower(trimmed).startswith("free"), F.lit("free"))
        .otherwise(F.lit("priced"))
    )
