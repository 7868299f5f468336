"""Single building blocks applied to the landed tables.

Each function runs one operator of the library on its own over the given
tables and returns what that operator produces, so that every block can be
inspected, timed and tested in isolation. The models and reports compose the
same functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridgap import params
from gridgap.functions.cleaning import blank_to_null, delimited, non_blank, normalized_city
from gridgap.functions.numbers import coalesce_zero, guarded_ratio, port_total
from gridgap.functions.time import as_date, iso_instant
from gridgap.operators.conform import STATE_KEYS, enrich
from gridgap.operators.ranking import global_row_number, row_number_within
from gridgap.operators.series import densify, latest_per_key, prior_value, running_totals, year_grid
from gridgap.plans import inputs
from gridgap.plans.analytics import latest_adoption, mart_state_ev_overview, mart_stations_by_region
from gridgap.plans.curated import (
    adoption,
    city_supply,
    fct_stations_by_state,
    fct_stations_by_state_year,
    series_stations,
)
from gridgap.plans.reports import top_n_cities
from gridgap.plans.staging import conform_registrations, current_scoped_records, current_stations, population_rows
from gridgap.quality.checks import (
    ACCEPTED_VALUES,
    EXPRESSION,
    NOT_NULL,
    RELATIONSHIPS,
    UNIQUE,
    UNIQUE_COMBINATION,
    Check,
    run_checks,
    with_status,
)
from gridgap.session import new_work_dir
from gridgap.sinks.publish import publish, publish_view, read_current
from gridgap.sources.json_text import elements, member, typed_entries, whole_value
from gridgap.sources.page_text import page_faults
from gridgap.sources.population import matrix, validate_payloads
from gridgap.sources.stations import newest_snapshot, typed_stations

K = list(STATE_KEYS)


def _stations(spark: SparkSession, base_dir: str) -> DataFrame:
    return current_stations(inputs.station_records(spark, base_dir), inputs.state_dim(spark, base_dir))


def _adoption(spark: SparkSession, base_dir: str) -> DataFrame:
    return adoption(conform_registrations(inputs.registrations(spark, base_dir), inputs.state_dim(spark, base_dir)))


# ---------------------------------------------------------------- scans and sinks


def feed_scope_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest-snapshot records that pass the scope rules, as delivered."""
    return current_scoped_records(inputs.station_records(spark, base_dir))


def normalize_station_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """In-scope records of the newest snapshot projected to the 20 typed fields."""
    return typed_stations(feed_scope_filter(spark, base_dir))


def scan_json_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every data row of every parseable population response, header skipped, positions mapped."""
    payloads = inputs.population_payloads(spark, base_dir)
    parsed = validate_payloads(payloads).where(F.col("data_rows").isNotNull()).select("payload_id", "vintage", "body")
    return _matrix_rows(parsed)


def _matrix_rows(parsed: DataFrame) -> DataFrame:
    rows = F.posexplode(matrix(F.col("body")))
    return (
        parsed.select("payload_id", "vintage", rows.alias("pos", "row"))
        .where(F.col("pos") > 0)
        .select(
            "payload_id",
            "vintage",
            F.col("row")[0].alias("state_name"),
            F.col("row")[1].alias("population_text"),
            F.col("row")[2].alias("state_fips"),
        )
    )


def scan_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """A landed table read by its logical name (the station records)."""
    return inputs.station_records(spark, base_dir)


def sink_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """The conformed stations published as a session view and read back by name."""
    publish_view(_stations(spark, base_dir), "stg_stations")
    return spark.table("stg_stations")


def sink_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The state fact written as a curated-layer table in a new folder and read back."""
    root = new_work_dir(spark, "warehouse")
    publish(fct_stations_by_state(spark, base_dir), root, "curated.fct_stations_by_state")
    return read_current(spark, root, "curated.fct_stations_by_state")


# ---------------------------------------------------------------- projections and filters


def project_rename(spark: SparkSession, base_dir: str) -> DataFrame:
    """Select, reorder and rename: record id becomes station_id."""
    return normalize_station_records(spark, base_dir).select(
        F.col("id").alias("station_id"), "station_name", "state", "city", "status_code"
    )


def derive_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Columns derived from earlier derived columns: vehicle total, then shares."""
    regs = inputs.registrations(spark, base_dir)
    total = regs.withColumn("total_ev_count", F.col("bev_count") + F.col("phev_count"))
    return total.withColumn("bev_share", guarded_ratio("bev_count", "total_ev_count"))


def filter_dated_operational(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current stations with an opening date and status open or temporarily closed."""
    return series_stations(_stations(spark, base_dir))


def filter_non_blank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current stations whose city has a character other than a space."""
    return _stations(spark, base_dir).where(non_blank("city"))


def case_when(spark: SparkSession, base_dir: str) -> DataFrame:
    """A searched CASE with compound conditions: BEV share when vehicles were counted."""
    regs = inputs.registrations(spark, base_dir)
    total = F.col("bev_count") + F.col("phev_count")
    share = F.when(total.isNotNull() & (total > 0), F.col("bev_count").cast("double") / total)
    return regs.withColumn("bev_share", share)


# ---------------------------------------------------------------- joins


def join_dimension_attribute(spark: SparkSession, base_dir: str) -> DataFrame:
    """The state fact with each state's census region attached."""
    return enrich(fct_stations_by_state(spark, base_dir), inputs.state_dim(spark, base_dir), "state_fips", ("census_region",))


def left_join_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every dimension state with its newest registration row, NULL when it has none."""
    latest = latest_adoption(_adoption(spark, base_dir)).drop("state_abbr", "state_name")
    return inputs.state_dim(spark, base_dir).join(latest, "state_fips", "left")


def left_join_composite(spark: SparkSession, base_dir: str) -> DataFrame:
    """The yearly station series aligned with registrations on (state, year)."""
    series = fct_stations_by_state_year(spark, base_dir)
    regs = _adoption(spark, base_dir).select("state_fips", F.col("registration_year").alias("vintage_year"), "total_ev_count")
    return series.join(regs, ["state_fips", "vintage_year"], "left")


def cross_join_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every dimension state paired with every series year (generated per state, no join)."""
    return year_grid(inputs.state_dim(spark, base_dir).select(*K), params.SERIES_START_YEAR, params.AS_OF_YEAR, params.SERIES_MAX_YEARS)


def gap_fill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stations opened per state and year placed on the full grid, gaps as 0."""
    grid = cross_join_grid(spark, base_dir)
    flows = (
        series_stations(_stations(spark, base_dir))
        .groupBy("state_fips", F.year("open_date").alias("vintage_year"))
        .agg(F.count(F.lit(1)).alias("new_stations"))
    )
    return densify(grid, flows, ["state_fips", "vintage_year"], ["new_stations"])


# ---------------------------------------------------------------- aggregations


def group_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current stations per state and status."""
    return _stations(spark, base_dir).groupBy(*K, "status_code").agg(F.count(F.lit(1)).alias("stations"))


def count_by_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """One count column per status, 0 when none match."""
    return _stations(spark, base_dir).groupBy(*K).agg(
        *[F.count_if(F.col("status_code") == s).alias(f"status_{s.lower()}") for s in ("E", "P", "T")]
    )


def count_with_capability(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stations per state with at least one DC fast port."""
    return _stations(spark, base_dir).groupBy(*K).agg(F.count_if(F.col("ev_dc_fast_num") > 0).alias("stations_with_dcfast"))


def sum_null_as_zero(spark: SparkSession, base_dir: str) -> DataFrame:
    """Port sums per state and tier, NULL counting as 0."""
    return _stations(spark, base_dir).groupBy(*K).agg(
        *[F.sum(coalesce_zero(c)).cast("bigint").alias(c) for c in ("ev_level1_evse_num", "ev_level2_evse_num", "ev_dc_fast_num")]
    )


def sum_across_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum per state of each station's three tiers added."""
    return _stations(spark, base_dir).groupBy(*K).agg(F.sum(port_total()).cast("bigint").alias("total_ports"))


def count_distinct(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact number of distinct non-NULL networks per state."""
    return _stations(spark, base_dir).groupBy(*K).agg(F.count_distinct("ev_network").alias("distinct_networks"))


def min_max_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Earliest and latest opening date per state."""
    return _stations(spark, base_dir).groupBy(*K).agg(F.min("open_date").alias("earliest"), F.max("open_date").alias("latest"))


def group_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Series stations and ports per state and opening year."""
    return (
        series_stations(_stations(spark, base_dir))
        .groupBy("state_fips", F.year("open_date").alias("open_year"))
        .agg(F.count(F.lit(1)).alias("stations"), F.sum(port_total()).cast("bigint").alias("ports"))
    )


def reaggregate_ratio_of_sums(spark: SparkSession, base_dir: str) -> DataFrame:
    """The regional roll-up: state measures summed per region, ratios from the sums."""
    return mart_stations_by_region(spark, base_dir)


# ---------------------------------------------------------------- windows and top-k


def latest_per_key_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each state's whole newest registration row."""
    return latest_per_key(
        conform_registrations(inputs.registrations(spark, base_dir), inputs.state_dim(spark, base_dir)),
        ["state_fips"],
        [F.desc_nulls_last("registration_year"), F.desc("bev_count")],
    )


def lag_prior_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each registration row with the state's previous row's vehicle total."""
    adopt = _adoption(spark, base_dir)
    order = [F.col(c) for c in ("registration_year", "bev_count", "phev_count")]
    return adopt.withColumn("prior_total", prior_value("total_ev_count", ["state_fips"], order)).select(
        *K, "registration_year", "total_ev_count", "prior_total"
    )


def period_growth_pct(spark: SparkSession, base_dir: str) -> DataFrame:
    """Growth over the previous reported row, NULL unless the prior is positive."""
    return _adoption(spark, base_dir).select(*K, "registration_year", "total_ev_count", "prior_year_total", "yoy_growth_pct")


def running_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running total of stations per state over the dense year grid."""
    return running_totals(gap_fill(spark, base_dir), ["state_fips"], "vintage_year", {"cumulative_stations": "new_stations"})


def rank_global(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gapless national rank of cities by station count (distributed)."""
    cities = city_supply(_stations(spark, base_dir))
    return global_row_number(cities, [F.desc("total_stations"), F.asc("city"), F.asc("state_fips")], "national_rank")


def rank_within_group(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gapless rank of cities within their state (split across ranges for large states)."""
    cities = city_supply(_stations(spark, base_dir))
    return row_number_within(cities, ["state_fips"], [F.desc("total_stations"), F.asc("city")], "state_rank")


def top_n_by_rank(spark: SparkSession, base_dir: str, n: int = params.TOP_N_CITIES) -> DataFrame:
    """Ranked cities whose national rank is at most n."""
    return top_n_cities(spark, base_dir, n)


# ---------------------------------------------------------------- scalar functions


def blank_to_null_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text fields of the newest snapshot with exactly '' turned into NULL."""
    recs = newest_snapshot(inputs.station_records(spark, base_dir))
    return recs.select("id", *[blank_to_null(c).alias(c) for c in ("city", "state", "zip", "ev_network", "open_date")])


def array_to_delimited(spark: SparkSession, base_dir: str) -> DataFrame:
    """Connector lists joined with commas; NULL or empty lists give NULL."""
    recs = newest_snapshot(inputs.station_records(spark, base_dir))
    return recs.select("id", "ev_connector_types", delimited("ev_connector_types").alias("connectors"))


def cast_json_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed fields of sound documents: station records read by key, population rows by position.

    Returns (source, document_id, name, number): a station's id or a state's population.
    """
    pages = inputs.station_pages(spark, base_dir)
    sound = pages.join(page_faults(pages).select("page_id").distinct(), "page_id", "left_anti")
    records = sound.select("page_id", F.explode(elements(member(whole_value("body"), "fuel_stations"))).alias("value"))
    by_key = typed_entries(F.col("value"), {"name": ("$.station_name", "string"), "number": ("$.id", "bigint")})
    payloads = validate_payloads(inputs.population_payloads(spark, base_dir)).where("valid")
    rows = payloads.select("payload_id", F.posexplode(elements(whole_value("body"))).alias("position", "value")).where("position > 0")
    by_position = typed_entries(F.col("value"), {"name": ("$[0]", "string"), "number": ("$[1]", "bigint")})
    return records.select(F.lit("stations").alias("source"), F.col("page_id").alias("document_id"), *by_key).unionByName(
        rows.select(F.lit("population").alias("source"), F.col("payload_id").alias("document_id"), *by_position)
    )


def upper_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """State codes upper-cased without trimming, with how many records carry each."""
    recs = newest_snapshot(inputs.station_records(spark, base_dir))
    return recs.groupBy("state", F.upper("state").alias("upper_state")).agg(F.count(F.lit(1)).alias("records"))


def normalize_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw city spellings and the trimmed, title-cased label they merge into."""
    recs = newest_snapshot(inputs.station_records(spark, base_dir))
    return recs.groupBy("city").agg(F.count(F.lit(1)).alias("records")).withColumn("label", normalized_city("city"))


def coalesce_zero_ports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Port tiers with NULL read as 0."""
    recs = newest_snapshot(inputs.station_records(spark, base_dir))
    return recs.select("id", *[coalesce_zero(c).alias(c) for c in ("ev_level1_evse_num", "ev_level2_evse_num", "ev_dc_fast_num")])


def extract_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Opening year of every current station."""
    return _stations(spark, base_dir).select("station_id", "open_date", F.year("open_date").alias("open_year"))


def guarded_ratio_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Open stations per DC fast station per state, NULL where there is none."""
    fact = fct_stations_by_state(spark, base_dir)
    return fact.select(*K, guarded_ratio("stations_open", "stations_with_dcfast").alias("open_per_dcfast_station"))


def share_of_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """Battery and plug-in hybrid shares of each registration row's total."""
    return _adoption(spark, base_dir).select(*K, "registration_year", "total_ev_count", "bev_share", "phev_share")


def year_spine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Series years from 1995 to the as-of year, one row per dimension state and year."""
    return cross_join_grid(spark, base_dir).select("state_fips", "vintage_year")


# ---------------------------------------------------------------- single checks


def _one_check(df: DataFrame, check: Check, parents: dict | None = None) -> DataFrame:
    return with_status(run_checks(df, [check], parents))


def check_not_null(spark: SparkSession, base_dir: str) -> DataFrame:
    """NULL updated_at among current conformed stations."""
    return _one_check(_stations(spark, base_dir), Check("stg_stations", NOT_NULL, "updated_at"))


def check_unique(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated station ids among current conformed stations."""
    return _one_check(_stations(spark, base_dir), Check("stg_stations", UNIQUE, "station_id"))


def check_unique_combination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated (state name, year) pairs among conformed registrations."""
    regs = conform_registrations(inputs.registrations(spark, base_dir), inputs.state_dim(spark, base_dir))
    return _one_check(regs, Check("stg_registrations", UNIQUE_COMBINATION, "state_name,registration_year"))


def check_accepted_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status codes outside E, P, T among current conformed stations."""
    return _one_check(_stations(spark, base_dir), Check("stg_stations", ACCEPTED_VALUES, "status_code", ("E", "P", "T")))


def check_relationships(spark: SparkSession, base_dir: str) -> DataFrame:
    """State codes of the state fact missing from the dimension."""
    dim = inputs.state_dim(spark, base_dir)
    check = Check("fct_stations_by_state", RELATIONSHIPS, "state_fips", "state_dim.state_fips")
    return _one_check(fct_stations_by_state(spark, base_dir), check, {"state_dim": dim})


def check_expression(spark: SparkSession, base_dir: str) -> DataFrame:
    """The tier identity of the state fact."""
    check = Check("fct_stations_by_state", EXPRESSION, "total_ports", "= total_level1_ports + total_level2_ports + total_dcfast_ports")
    return _one_check(fct_stations_by_state(spark, base_dir), check)


def check_scoped(spark: SparkSession, base_dir: str) -> DataFrame:
    """DC fast penetration within [0, 100] where it is defined."""
    check = Check(
        "mart_state_ev_overview", EXPRESSION, "dcfast_penetration_pct", "between 0 and 100", "dcfast_penetration_pct is not null"
    )
    return _one_check(mart_state_ev_overview(spark, base_dir), check)


def stamp_load_metadata(spark: SparkSession, base_dir: str, loaded_at: str = params.POPULATION_LOADED_AT) -> DataFrame:
    """Rows of the newest valid population response stamped with its vintage and one load time."""
    return population_rows(inputs.population_payloads(spark, base_dir), loaded_at)
