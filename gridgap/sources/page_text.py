"""Station pages delivered as text: faults, acceptance of whole deliveries, and records.

A page is an object with total_results and fuel_stations, an array of records.
One fault anywhere rejects the whole delivery, so a published table never mixes
good pages with damaged ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridgap.sources.json_text import TEXT, WHOLE_NUMBER, as_type, elements, has_type, is_text_list, member, whole_value
from gridgap.sources.payloads import record_schema
from gridgap.sources.stations import OPTIONAL_FIELDS, STATION_FIELDS

DATE_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
INSTANT_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})\z"
NUMBER_TYPES = r"\A(BIGINT|DOUBLE|FLOAT|DECIMAL\(.*\))\z"

UNREADABLE, COUNT, MISSING, BAD_VALUE = "unreadable", "count", "missing", "bad_value"


def _text_of(value: Column, pattern: str, type_name: str) -> Column:
    """'' or text that has a form and names a real date or instant."""
    text = as_type(value, "string")
    return has_type(value, TEXT) & ((text == "") | (text.rlike(pattern) & text.try_cast(type_name).isNotNull()))


def _fits(value: Column, field: str) -> Column:
    """Whether a value other than null can be loaded into a field's column."""
    if field == "updated_at":
        return _text_of(value, INSTANT_TEXT, "timestamp")
    if field in ("open_date", "date_last_confirmed"):
        return _text_of(value, DATE_TEXT, "date")
    if field == "ev_connector_types":
        return is_text_list(value)
    if field in ("latitude", "longitude"):
        return F.coalesce(F.schema_of_variant(value).rlike(NUMBER_TYPES), F.lit(False))
    if field == "id" or field.endswith("_num"):
        return has_type(value, WHOLE_NUMBER)
    return has_type(value, TEXT)


def _record_faults(record: Column) -> Column:
    """Array of (field, fault) for the fields of one record that are missing or don't fit."""

    def fault(field: str) -> Column:
        value = member(record, field)
        absent = F.lit(None if field in OPTIONAL_FIELDS else MISSING)
        found = F.when(value.isNull(), absent).when(~F.is_variant_null(value) & ~_fits(value, field), F.lit(BAD_VALUE))
        return F.when(found.isNotNull(), F.struct(F.lit(field).alias("field"), found.alias("fault")))

    return F.array_compact(F.array(*[fault(field) for field in STATION_FIELDS]))


def _parsed(pages: DataFrame) -> DataFrame:
    """Pages with their declared total and records, both NULL where a page is unreadable."""
    total, records = member(F.col("_page"), "total_results"), elements(member(F.col("_page"), "fuel_stations"))
    objects = F.forall(F.col("_records"), lambda record: F.schema_of_variant(record).startswith("OBJECT"))
    return (
        pages.select("page_id", "feed_token", whole_value("body").alias("_page"))
        .select("page_id", "feed_token", F.when(has_type(total, WHOLE_NUMBER), as_type(total, "bigint")).alias("_total"), records.alias("_records"))
        .withColumn("records", F.when(F.col("_total").isNotNull() & objects, F.col("_records")))
        .select("page_id", "feed_token", F.when(F.col("records").isNotNull(), F.col("_total")).alias("total"), "records")
    )


def page_faults(pages: DataFrame) -> DataFrame:
    """Every fault of every page: (page_id, feed_token, position, field, fault).

    Position is the record's place on the page, from 1; position and field are
    NULL for faults of the page itself. An unreadable page has no other fault.
    Pages without a fault give no row.
    """
    parsed = _parsed(pages)
    whole = F.when(F.col("records").isNull(), F.lit(UNREADABLE)).when(F.col("total") != F.size("records"), F.lit(COUNT))
    of_page = parsed.select(
        "page_id", "feed_token", F.lit(None).cast("int").alias("position"), F.lit(None).cast("string").alias("field"), whole.alias("fault")
    ).where("fault IS NOT NULL")
    of_records = (
        parsed.select("page_id", "feed_token", F.posexplode("records").alias("position", "record"))
        .select("page_id", "feed_token", (F.col("position") + 1).alias("position"), F.explode(_record_faults(F.col("record"))).alias("f"))
        .select("page_id", "feed_token", "position", "f.field", "f.fault")
    )
    return of_page.unionByName(of_records)


def delivery_status(pages: DataFrame, manifests: DataFrame) -> DataFrame:
    """Per delivery: pages received and announced, faults found, and whether it is accepted.

    A delivery without a manifest is never whole. Both sides are reduced to a row
    per delivery before they meet.
    """
    received = pages.groupBy("feed_token").agg(F.count("*").alias("pages"))
    announced = manifests.groupBy("feed_token").agg(F.sum("page_count").alias("announced_pages"))
    faults = page_faults(pages).groupBy("feed_token").agg(F.count("*").alias("faults"))
    status = received.join(announced, "feed_token", "left").join(faults, "feed_token", "left").fillna(0, ["faults"])
    whole = F.coalesce(F.col("pages") == F.col("announced_pages"), F.lit(False))
    return status.withColumn("accepted", whole & (F.col("faults") == 0))


def page_records(pages: DataFrame) -> DataFrame:
    """Records of accepted pages with the fields of the feed's landing layout; unknown fields are left out."""
    records = _parsed(pages).select("feed_token", F.explode("records").alias("record"))
    fields = [F.try_variant_get("record", f"$.{f.name}", f.dataType.simpleString()).alias(f.name) for f in record_schema().fields]
    return records.select("feed_token", *fields)
