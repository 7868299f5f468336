"""Population responses: a JSON matrix whose first row is a header.

Each data row is [name, population, fips], all strings. A response is usable
only when every data row has three entries and an integer population.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridgap.sources.json_text import as_type, elements, is_text_list, whole_value

MATRIX_TYPE = "array<array<string>>"
INTEGER_TEXT = r"\A-?[0-9]+\z"


def matrix(body: Column) -> Column:
    """The body as an array of arrays of text; NULL unless it is one JSON array of string arrays."""
    value = whole_value(body)
    strict = F.coalesce(F.forall(elements(value), is_text_list), F.lit(False))
    return F.when(strict, as_type(value, MATRIX_TYPE))


def _data_rows(body: Column) -> Column:
    rows = matrix(body)
    return F.slice(rows, F.lit(2), F.greatest(F.size(rows) - 1, F.lit(0)))


def _row_fault(row: Column) -> Column:
    """What is wrong with a data row: not three entries, or a population that is no 64-bit integer."""
    integer = F.coalesce(row[1].rlike(INTEGER_TEXT) & row[1].try_cast("bigint").isNotNull(), F.lit(False))
    return F.when(F.size(row) != 3, F.lit("entries")).when(~integer, F.lit("bad_value"))


def payload_faults(payloads: DataFrame) -> DataFrame:
    """Every fault of every response: (payload_id, position, field, fault).

    Position counts the rows after the header, from 1. A body that isn't an
    array of string arrays is 'unreadable' and has no other fault.
    """
    data = payloads.select("payload_id", _data_rows(F.col("body")).alias("rows"))
    unreadable = data.where("rows IS NULL").select(
        "payload_id", F.lit(None).cast("int").alias("position"), F.lit(None).cast("string").alias("field"), F.lit("unreadable").alias("fault")
    )
    of_rows = data.select("payload_id", F.posexplode("rows").alias("position", "row")).select(
        "payload_id", (F.col("position") + 1).alias("position"), _row_fault(F.col("row")).alias("fault")
    )
    named = F.when(F.col("fault") == "bad_value", F.lit("population"))
    return unreadable.unionByName(of_rows.where("fault IS NOT NULL").withColumn("field", named))


def validate_payloads(payloads: DataFrame) -> DataFrame:
    """Per response: data rows, rows with an unusable population, validity.

    data_rows and bad_rows are NULL when the body is not a JSON array of arrays.
    """
    data = F.col("_data")
    return payloads.withColumn("_data", _data_rows(F.col("body"))).select(
        "payload_id",
        "vintage",
        "fetched_at",
        "body",
        F.when(data.isNotNull(), F.size(data)).cast("bigint").alias("data_rows"),
        F.when(data.isNotNull(), F.size(F.filter(data, lambda row: _row_fault(row).isNotNull()))).cast("bigint").alias("bad_rows"),
    ).withColumn(
        "valid", F.coalesce(F.col("data_rows").isNotNull() & (F.col("bad_rows") == 0), F.lit(False))
    )


def newest_valid_payload(payloads: DataFrame) -> DataFrame:
    """The valid response with the greatest vintage (then fetched_at, payload_id).

    One row; responses are one per year, so ordering them is a tiny top-1.
    """
    return (
        validate_payloads(payloads)
        .where("valid")
        .orderBy(F.desc("vintage"), F.desc("fetched_at"), F.desc("payload_id"))
        .limit(1)
    )


def payload_rows(payload: DataFrame) -> DataFrame:
    """Explode a chosen response into one row per data row (header skipped)."""
    rows = F.explode(_data_rows(F.col("body")))
    return payload.select("payload_id", "vintage", "fetched_at", rows.alias("_row")).select(
        "payload_id",
        "vintage",
        "fetched_at",
        F.col("_row")[0].alias("state_name"),
        F.col("_row")[1].cast("bigint").alias("population"),
        F.col("_row")[2].alias("state_fips"),
    )
