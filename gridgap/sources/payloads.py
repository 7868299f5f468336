"""Delivered station pages as JSON envelopes.

Each page is an object {"total_results": n, "fuel_stations": [record, ...]}.
Records are first kept as raw JSON text, so that a missing field can be told
apart from a NULL one, then parsed with a declared schema. Large deliveries
scale through many page files: a multi-line JSON document is read by one task
per file, and JSON Lines files (one envelope per line) split further.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridgap.sources.stations import OPTIONAL_FIELDS, RAW_RECORD_DDL, STATION_FIELDS, _schema

ENVELOPE_JSON_DDL = "total_results bigint, fuel_stations array<string>"


class EnvelopeCountMismatch(ValueError):
    """A page carries a different number of records than it declares."""


class MissingRecordField(ValueError):
    """A record lacks a field every record must carry."""


def record_schema() -> StructType:
    """Fields of a delivered record (the landing layout without page and token)."""
    full = _schema(RAW_RECORD_DDL)
    return StructType([f for f in full.fields if f.name not in ("envelope_id", "feed_token")])


def read_envelopes(spark: SparkSession, paths: str | list[str], multi_line: bool = True) -> DataFrame:
    """One row per page: its file, declared total and raw record texts."""
    reader = spark.read.schema(ENVELOPE_JSON_DDL).option("mode", "FAILFAST").option("multiLine", multi_line)
    return reader.json(paths).withColumn("file_name", F.input_file_name())


def check_envelope_counts(pages: DataFrame) -> None:
    """Fail when any page's record count differs from its declared total.

    An empty page that declares zero records passes.
    """
    carried = F.coalesce(F.size("fuel_stations"), F.lit(0))
    bad = pages.where(~F.col("total_results").eqNullSafe(carried)).select("file_name", "total_results").limit(1).collect()
    if bad:
        raise EnvelopeCountMismatch(f"{bad[0]['file_name']} declares {bad[0]['total_results']} records but carries others")


def missing_fields(raw: DataFrame, required: tuple[str, ...]) -> DataFrame:
    """Raw records with the required fields they lack (as an array)."""
    needed = F.array(*[F.lit(k) for k in required])
    return raw.withColumn("missing", F.array_except(needed, F.json_object_keys("raw"))).where(F.size("missing") > 0)


def check_pages(pages: DataFrame, required: tuple[str, ...]) -> None:
    """Fail on the first page whose count is off or that has a record lacking a required field.

    Both tests run in one pass over the pages, before any record is used.
    """
    needed = F.array(*[F.lit(k) for k in required])
    carried = F.coalesce(F.size("fuel_stations"), F.lit(0))
    incomplete = F.filter(
        F.coalesce(F.col("fuel_stations"), F.array().cast("array<string>")),
        lambda r: F.size(F.array_except(needed, F.json_object_keys(r))) > 0,
    )
    bad = (
        pages.select("file_name", "total_results", carried.alias("carried"), incomplete.alias("incomplete"))
        .where(~F.col("total_results").eqNullSafe(F.col("carried")) | (F.size("incomplete") > 0))
        .limit(1)
        .collect()
    )
    if not bad:
        return
    page = bad[0]
    if page["total_results"] != page["carried"]:
        raise EnvelopeCountMismatch(f"{page['file_name']} declares {page['total_results']} records but carries {page['carried']}")
    keys = set(json.loads(page["incomplete"][0]))
    raise MissingRecordField(f"{page['file_name']}: record lacks {', '.join(k for k in required if k not in keys)}")


def scan_station_envelopes(spark: SparkSession, paths: str | list[str], multi_line: bool = True, strict: bool = True) -> DataFrame:
    """Records of delivered pages, count-checked, with every record field parsed.

    In strict mode a record missing a required field fails the load (a
    missing connector list is allowed and read as NULL). Unknown fields are
    ignored. The checks run before the records are returned, so a failing
    delivery is never written anywhere.
    """
    pages = read_envelopes(spark, paths, multi_line)
    if strict:
        check_pages(pages, tuple(f for f in STATION_FIELDS if f not in OPTIONAL_FIELDS))
    else:
        check_envelope_counts(pages)
    raw = pages.select("file_name", F.explode("fuel_stations").alias("raw"))
    return raw.select("file_name", F.from_json("raw", record_schema()).alias("r")).select("file_name", "r.*")
