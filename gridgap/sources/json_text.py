"""Delivered JSON text read without loosening any type.

A reader with a declared schema turns numbers into text and drops what doesn't
fit. Here a text is parsed into a variant, which keeps each value's own type, so
that a wrong one can reject its delivery.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHOLE_NUMBER = "BIGINT"  # the type of an unquoted 64-bit integer
TEXT = "STRING"


def whole_value(body: Column | str) -> Column:
    """The one JSON value a text holds; NULL when it holds none, several, or anything else besides."""
    values = elements(F.try_parse_json(F.concat(F.lit("["), body if isinstance(body, Column) else F.col(body), F.lit("]"))))
    return F.when(F.size(values) == 1, values[0])


def member(value: Column, name: str) -> Column:
    """A member of a JSON object: NULL when absent, a variant null when it says null."""
    return F.try_variant_get(value, f"$.{name}", "variant")


def elements(value: Column) -> Column:
    """The elements of a JSON array, NULL for any other value."""
    return F.try_variant_get(value, "$", "array<variant>")


def as_type(value: Column, type_name: str) -> Column:
    return F.try_variant_get(value, "$", type_name)


def has_type(value: Column, *names: str) -> Column:
    return F.coalesce(F.schema_of_variant(value).isin(*names), F.lit(False))


def is_text_list(value: Column) -> Column:
    """Whether a value is an array of strings only; an empty one is."""
    return F.coalesce(F.forall(elements(value), lambda entry: has_type(entry, TEXT)), F.lit(False))


def typed_entries(value: Column, types: dict[str, tuple[str, str]]) -> list[Column]:
    """Columns read from a JSON value by key ('$.id') or position ('$[1]'), given as name: (path, type).

    Null and absent entries give NULL; one that can't be cast fails the query.
    """
    return [F.variant_get(value, path, type_name).alias(name) for name, (path, type_name) in types.items()]
