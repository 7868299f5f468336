"""Station feed: snapshot selection, scope rules and typing of records.

Each delivered snapshot is named by its feed token (an ISO instant, so text
order is time order). Records arrive flattened from page envelopes; a snapshot
is loadable only when every envelope carries the records it declares.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridgap.functions.cleaning import blank_to_null, delimited
from gridgap.functions.time import as_date, iso_instant
from gridgap.sources.tables import require_columns

# Scope of the public charging feed: electric, US, public, open/planned/temporary.
SCOPE_RULES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("fuel_type", ("ELEC",)),
    ("country", ("US",)),
    ("access_code", ("public",)),
    ("status_code", ("E", "P", "T")),
)

# The 20 fields a station record must carry, in load order.
STATION_FIELDS = (
    "id",
    "station_name",
    "updated_at",
    "date_last_confirmed",
    "latitude",
    "longitude",
    "street_address",
    "city",
    "state",
    "zip",
    "ev_level1_evse_num",
    "ev_level2_evse_num",
    "ev_dc_fast_num",
    "ev_connector_types",
    "status_code",
    "access_code",
    "ev_network",
    "ev_pricing",
    "facility_type",
    "open_date",
)
# Fields a record may omit; a missing connector list is loaded as NULL.
OPTIONAL_FIELDS = ("ev_connector_types",)

TEXT_FIELDS = (
    "station_name",
    "street_address",
    "city",
    "state",
    "zip",
    "status_code",
    "access_code",
    "ev_network",
    "ev_pricing",
    "facility_type",
)


def newest_token(records: DataFrame, token_col: str = "feed_token") -> Column:
    """Greatest feed token as a scalar subquery.

    Used in a filter, Spark evaluates it once and pushes the equality into the
    Parquet scan, so only the newest snapshot's row groups are decoded.
    """
    return records.select(F.max(token_col)).scalar()


def newest_snapshot(records: DataFrame, token_col: str = "feed_token") -> DataFrame:
    return records.where(F.col(token_col) == newest_token(records, token_col))


def scope_condition(rules=SCOPE_RULES) -> Column:
    """All scope rules together, as a filter; '' and NULL fail every rule.

    Kept as plain IN predicates (a NULL result drops the row in a filter) so
    that Spark pushes them into the Parquet scan.
    """
    cond = None
    for column, allowed in rules:
        test = F.col(column).isin(*allowed)
        cond = test if cond is None else cond & test
    return cond


def in_scope(records: DataFrame, rules=SCOPE_RULES) -> DataFrame:
    return records.where(scope_condition(rules))


def first_failed_rule(rules=SCOPE_RULES) -> Column:
    """Name of the first scope rule a record fails, or 'kept'."""
    expr = None
    for column, allowed in reversed(rules):
        passes = F.coalesce(blank_to_null(column).isin(*allowed), F.lit(False))
        expr = F.when(~passes, F.lit(column)).otherwise(expr if expr is not None else F.lit("kept"))
    return expr


def typed_stations(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Project records to the 20 typed station fields (plus any kept as they are).

    Exactly '' becomes NULL on text and date fields; the connector list becomes
    one comma-joined string; dates and instants are typed. Unknown fields are
    dropped; a missing required field fails.
    """
    require_columns(
        records, [f for f in STATION_FIELDS if f not in OPTIONAL_FIELDS], "station records"
    )
    connectors = (
        delimited("ev_connector_types")
        if "ev_connector_types" in records.columns
        else F.lit(None).cast("string")
    )
    exprs = {
        "id": F.col("id").cast("bigint"),
        "updated_at": iso_instant("updated_at"),
        "date_last_confirmed": as_date("date_last_confirmed"),
        "latitude": F.col("latitude").cast("double"),
        "longitude": F.col("longitude").cast("double"),
        "ev_level1_evse_num": F.col("ev_level1_evse_num").cast("bigint"),
        "ev_level2_evse_num": F.col("ev_level2_evse_num").cast("bigint"),
        "ev_dc_fast_num": F.col("ev_dc_fast_num").cast("bigint"),
        "ev_connector_types": connectors,
        "open_date": as_date("open_date"),
    }
    for name in TEXT_FIELDS:
        exprs[name] = blank_to_null(name)
    return records.select(*[exprs[name].alias(name) for name in STATION_FIELDS], *keep)


def envelope_counts(records: DataFrame, envelopes: DataFrame) -> DataFrame:
    """Per envelope: declared total against records received.

    Records are counted per envelope with a partial aggregate first, so only
    one small row per envelope and task crosses the shuffle.
    """
    received = records.groupBy("envelope_id").agg(F.count(F.lit(1)).alias("received"))
    return (
        envelopes.select("envelope_id", "feed_token", "total_results", "received_at")
        .join(received, "envelope_id", "left")
        .withColumn("received", F.coalesce("received", F.lit(0)).cast("bigint"))
    )


def snapshot_status(records: DataFrame, envelopes: DataFrame) -> DataFrame:
    """Per delivered snapshot: envelopes, declared and received records, acceptance."""
    return status_of_pages(envelope_counts(records, envelopes))


def status_of_pages(counted: DataFrame) -> DataFrame:
    """The same from pages whose records are already counted as `received`."""
    return counted.groupBy("feed_token").agg(
        F.count(F.lit(1)).alias("envelopes"),
        F.sum("total_results").cast("bigint").alias("declared_records"),
        F.sum("received").cast("bigint").alias("received_records"),
        F.count_if(F.col("total_results") != F.col("received")).alias("bad_envelopes"),
    ).withColumn("accepted", F.col("bad_envelopes") == 0)


def accepted_tokens(records: DataFrame, envelopes: DataFrame) -> DataFrame:
    return snapshot_status(records, envelopes).where("accepted").select("feed_token")


def newest_accepted_snapshot(records: DataFrame, envelopes: DataFrame) -> DataFrame:
    """Records of the greatest snapshot whose every envelope is complete."""
    token = accepted_tokens(records, envelopes).select(F.max("feed_token")).scalar()
    return records.where(F.col("feed_token") == token)


def _schema(ddl: str):
    from pyspark.sql.types import _parse_datatype_string

    return _parse_datatype_string(ddl)


# Landed station record pages and the envelope manifest, as delivered.
RAW_RECORD_DDL = (
    "envelope_id bigint, feed_token string, id bigint, station_name string, updated_at string, "
    "date_last_confirmed string, latitude double, longitude double, street_address string, city string, "
    "state string, zip string, ev_level1_evse_num bigint, ev_level2_evse_num bigint, ev_dc_fast_num bigint, "
    "ev_connector_types array<string>, status_code string, access_code string, ev_network string, "
    "ev_pricing string, facility_type string, open_date string, fuel_type string, country string, "
    "access_days_time string, intersection_directions string, station_phone string, owner_type_code string"
)
ENVELOPE_DDL = (
    "envelope_id bigint, feed_token string, total_results bigint, received_at timestamp, "
    "file_name string, byte_size bigint"
)


def raw_record_schema():
    return _schema(RAW_RECORD_DDL)


def envelope_schema():
    return _schema(ENVELOPE_DDL)
