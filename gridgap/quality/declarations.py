"""The 145 declared checks of the eleven models.

21 guard the staging views, 74 the curated facts and 50 the analytics marts.
FK means the column's non-NULL values must exist as state_dim.state_fips.
"""

from __future__ import annotations

from gridgap.quality.checks import (
    ACCEPTED_VALUES,
    EXPRESSION,
    NOT_NULL,
    RELATIONSHIPS,
    UNIQUE,
    UNIQUE_COMBINATION,
    Check,
)

# Census regions a state or region row may carry.
REGIONS = ("Northeast", "Midwest", "South", "West", "Territory")
# Station status codes: open, planned, temporarily unavailable.
STATUSES = ("E", "P", "T")
FK = "state_dim.state_fips"

STAGING_MODELS = ("stg_stations", "stg_population", "stg_registrations")
CURATED_MODELS = (
    "fct_stations_by_state",
    "fct_ev_adoption_by_state_year",
    "fct_stations_by_state_year",
    "fct_stations_by_city",
)
ANALYTICS_MODELS = (
    "mart_state_ev_overview",
    "mart_ev_growth_trends",
    "mart_stations_by_region",
    "mart_top_cities",
)


def _nn(model: str, *columns: str) -> list[Check]:
    return [Check(model, NOT_NULL, c) for c in columns]


def _expr(model: str, column: str, expression: str, where: str | None = None) -> Check:
    return Check(model, EXPRESSION, column, expression, where)


def staging_checks() -> list[Check]:
    s, p, r = STAGING_MODELS
    return [
        Check(s, NOT_NULL, "station_id"),
        Check(s, UNIQUE, "station_id"),
        *_nn(s, "updated_at", "latitude", "longitude", "state_abbr", "status_code"),
        Check(s, ACCEPTED_VALUES, "status_code", STATUSES),
        Check(p, NOT_NULL, "state_fips"),
        Check(p, UNIQUE, "state_fips"),
        *_nn(p, "state_name", "population"),
        _expr(p, "population", "> 0"),
        Check(p, NOT_NULL, "acs_year"),
        Check(r, UNIQUE_COMBINATION, "state_name,registration_year"),
        *_nn(r, "state_name", "registration_year", "bev_count"),
        _expr(r, "bev_count", ">= 0"),
        Check(r, NOT_NULL, "phev_count"),
        _expr(r, "phev_count", ">= 0"),
    ]


def curated_checks() -> list[Check]:
    st, ad, sy, ci = CURATED_MODELS
    state = [
        Check(st, NOT_NULL, "state_fips"),
        Check(st, UNIQUE, "state_fips"),
        Check(st, RELATIONSHIPS, "state_fips", FK),
        Check(st, NOT_NULL, "state_abbr"),
        Check(st, UNIQUE, "state_abbr"),
        Check(st, NOT_NULL, "state_name"),
        Check(st, UNIQUE, "state_name"),
        Check(st, NOT_NULL, "total_stations"),
        _expr(st, "total_stations", "> 0"),
        *_nn(st, "stations_open", "stations_planned", "stations_temporary", "stations_with_dcfast"),
        _expr(st, "stations_with_dcfast", ">= 0"),
        _expr(st, "stations_with_dcfast", "<= total_stations"),
        Check(st, NOT_NULL, "total_level1_ports"),
        _expr(st, "total_level1_ports", ">= 0"),
        Check(st, NOT_NULL, "total_level2_ports"),
        _expr(st, "total_level2_ports", ">= 0"),
        Check(st, NOT_NULL, "total_dcfast_ports"),
        _expr(st, "total_dcfast_ports", ">= 0"),
        Check(st, NOT_NULL, "total_ports"),
        _expr(st, "total_ports", "= total_level1_ports + total_level2_ports + total_dcfast_ports"),
        Check(st, NOT_NULL, "distinct_networks"),
    ]
    adoption = [
        Check(ad, UNIQUE_COMBINATION, "state_fips,registration_year"),
        Check(ad, NOT_NULL, "state_fips"),
        Check(ad, RELATIONSHIPS, "state_fips", FK),
        *_nn(ad, "state_abbr", "state_name", "registration_year", "bev_count"),
        _expr(ad, "bev_count", ">= 0"),
        Check(ad, NOT_NULL, "phev_count"),
        _expr(ad, "phev_count", ">= 0"),
        Check(ad, NOT_NULL, "total_ev_count"),
        _expr(ad, "total_ev_count", "= bev_count + phev_count"),
        _expr(ad, "bev_share", "between 0 and 1"),
        _expr(ad, "phev_share", "between 0 and 1"),
    ]
    series = [
        Check(sy, UNIQUE_COMBINATION, "state_fips,vintage_year"),
        Check(sy, NOT_NULL, "state_fips"),
        Check(sy, RELATIONSHIPS, "state_fips", FK),
        *_nn(sy, "state_abbr", "state_name", "vintage_year", "new_stations"),
        _expr(sy, "new_stations", ">= 0"),
        Check(sy, NOT_NULL, "new_level1_ports"),
        _expr(sy, "new_level1_ports", ">= 0"),
        Check(sy, NOT_NULL, "new_level2_ports"),
        _expr(sy, "new_level2_ports", ">= 0"),
        Check(sy, NOT_NULL, "new_dcfast_ports"),
        _expr(sy, "new_dcfast_ports", ">= 0"),
        Check(sy, NOT_NULL, "new_total_ports"),
        _expr(sy, "new_total_ports", "= new_level1_ports + new_level2_ports + new_dcfast_ports"),
        Check(sy, NOT_NULL, "cumulative_stations"),
        _expr(sy, "cumulative_stations", ">= new_stations"),
        *_nn(sy, "cumulative_level1_ports", "cumulative_level2_ports", "cumulative_dcfast_ports", "cumulative_total_ports"),
        _expr(
            sy,
            "cumulative_total_ports",
            "= cumulative_level1_ports + cumulative_level2_ports + cumulative_dcfast_ports",
        ),
    ]
    city = [
        Check(ci, UNIQUE_COMBINATION, "state_fips,city"),
        Check(ci, NOT_NULL, "state_fips"),
        Check(ci, RELATIONSHIPS, "state_fips", FK),
        *_nn(ci, "state_abbr", "state_name", "city", "total_stations"),
        _expr(ci, "total_stations", "> 0"),
        *_nn(ci, "stations_open", "stations_with_dcfast"),
        _expr(ci, "stations_with_dcfast", "<= total_stations"),
        Check(ci, NOT_NULL, "total_ports"),
        _expr(ci, "total_ports", "= total_level1_ports + total_level2_ports + total_dcfast_ports"),
    ]
    return state + adoption + series + city


def analytics_checks() -> list[Check]:
    ov, gt, rg, tc = ANALYTICS_MODELS
    overview = [
        Check(ov, NOT_NULL, "state_fips"),
        Check(ov, UNIQUE, "state_fips"),
        Check(ov, RELATIONSHIPS, "state_fips", FK),
        Check(ov, NOT_NULL, "state_abbr"),
        Check(ov, UNIQUE, "state_abbr"),
        Check(ov, NOT_NULL, "state_name"),
        Check(ov, UNIQUE, "state_name"),
        Check(ov, NOT_NULL, "census_region"),
        Check(ov, ACCEPTED_VALUES, "census_region", REGIONS),
        Check(ov, NOT_NULL, "total_stations"),
        _expr(ov, "total_stations", "> 0"),
        *_nn(ov, "stations_open", "stations_with_dcfast"),
        _expr(ov, "stations_with_dcfast", "<= total_stations"),
        Check(ov, NOT_NULL, "total_ports"),
        _expr(ov, "total_ports", "= total_level1_ports + total_level2_ports + total_dcfast_ports"),
        _expr(ov, "dcfast_penetration_pct", "between 0 and 100", "dcfast_penetration_pct is not null"),
        _expr(ov, "bev_share", "between 0 and 1", "bev_share is not null"),
    ]
    trends = [
        Check(gt, UNIQUE_COMBINATION, "state_fips,year"),
        Check(gt, NOT_NULL, "state_fips"),
        Check(gt, RELATIONSHIPS, "state_fips", FK),
        *_nn(gt, "state_abbr", "state_name", "year", "new_stations"),
        _expr(gt, "new_stations", ">= 0"),
        Check(gt, NOT_NULL, "new_total_ports"),
        _expr(gt, "new_total_ports", "= new_level1_ports + new_level2_ports + new_dcfast_ports"),
        Check(gt, NOT_NULL, "cumulative_stations"),
        _expr(gt, "cumulative_stations", ">= new_stations"),
        Check(gt, NOT_NULL, "cumulative_total_ports"),
        _expr(
            gt,
            "cumulative_total_ports",
            "= cumulative_level1_ports + cumulative_level2_ports + cumulative_dcfast_ports",
        ),
    ]
    region = [
        Check(rg, NOT_NULL, "census_region"),
        Check(rg, UNIQUE, "census_region"),
        Check(rg, ACCEPTED_VALUES, "census_region", REGIONS),
        Check(rg, NOT_NULL, "state_count"),
        _expr(rg, "state_count", "> 0"),
        *_nn(rg, "total_stations", "stations_with_dcfast"),
        _expr(rg, "stations_with_dcfast", "<= total_stations"),
        _expr(rg, "dcfast_penetration_pct", "between 0 and 100", "dcfast_penetration_pct is not null"),
    ]
    cities = [
        Check(tc, UNIQUE_COMBINATION, "state_fips,city"),
        Check(tc, NOT_NULL, "state_fips"),
        Check(tc, RELATIONSHIPS, "state_fips", FK),
        *_nn(tc, "city", "total_stations"),
        _expr(tc, "total_stations", "> 0"),
        Check(tc, NOT_NULL, "national_rank"),
        Check(tc, UNIQUE, "national_rank"),
        Check(tc, NOT_NULL, "state_rank"),
    ]
    return overview + trends + region + cities


def all_checks() -> list[Check]:
    return staging_checks() + curated_checks() + analytics_checks()
