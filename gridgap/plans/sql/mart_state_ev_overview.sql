-- Supply against latest demand and population per state with stations.
WITH stations AS (
    SELECT r.id AS station_id, d.state_fips, d.state_abbr, d.state_name,
           nullif(r.station_name, '') AS station_name,
           nullif(r.street_address, '') AS street_address,
           nullif(r.city, '') AS city,
           nullif(r.zip, '') AS zip,
           r.latitude, r.longitude,
           r.ev_level1_evse_num, r.ev_level2_evse_num, r.ev_dc_fast_num,
           CASE WHEN len(r.ev_connector_types) > 0 THEN array_to_string(r.ev_connector_types, ',') END AS ev_connector_types,
           nullif(r.ev_network, '') AS ev_network,
           nullif(r.ev_pricing, '') AS ev_pricing,
           nullif(r.status_code, '') AS status_code,
           nullif(r.access_code, '') AS access_code,
           nullif(r.facility_type, '') AS facility_type,
           CAST(nullif(r.date_last_confirmed, '') AS DATE) AS date_last_confirmed,
           CAST(nullif(r.open_date, '') AS DATE) AS open_date,
           CAST(nullif(r.updated_at, '') AS TIMESTAMPTZ) AS updated_at
    FROM station_records r
    JOIN state_dim d ON upper(r.state) = d.state_abbr
    WHERE r.feed_token = (SELECT max(feed_token) FROM station_records)
      AND r.fuel_type = 'ELEC' AND r.country = 'US' AND r.access_code = 'public'
      AND r.status_code IN ('E', 'P', 'T')
),
state_supply AS (
SELECT state_fips, state_abbr, state_name,
       count(*)::BIGINT AS total_stations,
       count(*) FILTER (WHERE status_code = 'E')::BIGINT AS stations_open,
       count(*) FILTER (WHERE status_code = 'P')::BIGINT AS stations_planned,
       count(*) FILTER (WHERE status_code = 'T')::BIGINT AS stations_temporary,
       count(*) FILTER (WHERE ev_dc_fast_num > 0)::BIGINT AS stations_with_dcfast,
       sum(coalesce(ev_level1_evse_num, 0))::BIGINT AS total_level1_ports,
       sum(coalesce(ev_level2_evse_num, 0))::BIGINT AS total_level2_ports,
       sum(coalesce(ev_dc_fast_num, 0))::BIGINT AS total_dcfast_ports,
       sum(coalesce(ev_level1_evse_num, 0) + coalesce(ev_level2_evse_num, 0) + coalesce(ev_dc_fast_num, 0))::BIGINT AS total_ports,
       count(DISTINCT ev_network)::BIGINT AS distinct_networks,
       min(open_date) AS earliest_station_opened,
       max(open_date) AS latest_station_opened
FROM stations
GROUP BY state_fips, state_abbr, state_name
),
adoption AS (
    SELECT d.state_fips, d.state_abbr, d.state_name, r.registration_year::INTEGER AS registration_year,
           r.bev_count, r.phev_count, (r.bev_count + r.phev_count)::BIGINT AS total_ev_count,
           CASE WHEN r.bev_count + r.phev_count > 0 THEN r.bev_count::DOUBLE / (r.bev_count + r.phev_count) END AS bev_share,
           CASE WHEN r.bev_count + r.phev_count > 0 THEN r.phev_count::DOUBLE / (r.bev_count + r.phev_count) END AS phev_share,
           lag(r.bev_count + r.phev_count) OVER (PARTITION BY d.state_fips ORDER BY r.registration_year, r.bev_count, r.phev_count)::BIGINT AS prior_year_total
    FROM ev_registrations r JOIN state_dim d ON r.state_name = d.state_name
),
adoption_growth AS (
    SELECT *, CASE WHEN prior_year_total > 0 THEN (total_ev_count - prior_year_total)::DOUBLE * 100 / prior_year_total END AS yoy_growth_pct
    FROM adoption
),
parsed AS (
    SELECT payload_id, vintage, fetched_at,
           CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY' THEN json_transform(body, '[["VARCHAR"]]') END AS m
    FROM population_payloads
),
checked AS (
    SELECT *, m[2:] AS data_rows,
           len(list_filter(m[2:], lambda r: NOT coalesce(len(r) = 3 AND regexp_full_match(r[2], '-?[0-9]+'), false))) AS bad_rows
    FROM parsed WHERE m IS NOT NULL
),
chosen AS (
    SELECT * FROM checked WHERE bad_rows = 0
    ORDER BY vintage DESC, fetched_at DESC, payload_id DESC LIMIT 1
),
raw_population AS (
    SELECT r[3] AS state_fips, r[1] AS state_name, CAST(r[2] AS BIGINT) AS population, vintage::INTEGER AS acs_year
    FROM (SELECT vintage, unnest(data_rows) AS r FROM chosen)
),
population AS (
    SELECT d.state_fips, d.state_abbr, d.state_name, p.population, p.acs_year,
           TIMESTAMP '2026-05-01 00:00:00' AS loaded_at
    FROM raw_population p JOIN state_dim d ON p.state_fips = d.state_fips
),
overview AS (
    SELECT f.state_fips, f.state_abbr, f.state_name, d.census_region,
           f.total_stations, f.stations_open, f.stations_planned, f.stations_with_dcfast,
           f.total_level1_ports, f.total_level2_ports, f.total_dcfast_ports, f.total_ports,
           f.distinct_networks, f.earliest_station_opened, f.latest_station_opened,
           a.registration_year AS ev_data_year, a.bev_count, a.phev_count, a.total_ev_count,
           a.bev_share, a.phev_share, a.yoy_growth_pct AS ev_yoy_growth_pct,
           p.acs_year AS population_year, p.population,
           CASE WHEN p.population > 0 THEN f.total_stations::DOUBLE * 100000 / p.population END AS stations_per_100k_pop,
           CASE WHEN p.population > 0 THEN f.total_dcfast_ports::DOUBLE * 100000 / p.population END AS dcfast_ports_per_100k_pop,
           CASE WHEN p.population > 0 THEN f.total_ports::DOUBLE * 100000 / p.population END AS total_ports_per_100k_pop,
           CASE WHEN p.population > 0 THEN a.total_ev_count::DOUBLE * 1000 / p.population END AS evs_per_1k_pop,
           CASE WHEN f.stations_open > 0 THEN a.total_ev_count::DOUBLE / f.stations_open END AS evs_per_open_station,
           CASE WHEN a.total_ev_count > 0 THEN f.total_ports::DOUBLE / a.total_ev_count END AS ports_per_ev,
           CASE WHEN f.total_stations > 0 THEN f.stations_with_dcfast::DOUBLE * 100 / f.total_stations END AS dcfast_penetration_pct,
           CASE WHEN f.stations_open > 0 THEN f.total_level2_ports::DOUBLE / f.stations_open END AS avg_l2_per_open_station
    FROM state_supply f
    JOIN state_dim d ON f.state_fips = d.state_fips
    LEFT JOIN (SELECT * FROM adoption_growth QUALIFY row_number() OVER (PARTITION BY state_fips ORDER BY registration_year DESC, total_ev_count DESC) = 1) a
      ON a.state_fips = f.state_fips
    LEFT JOIN (SELECT * FROM population QUALIFY row_number() OVER (PARTITION BY state_fips ORDER BY acs_year DESC, population DESC) = 1) p
      ON p.state_fips = f.state_fips
)
SELECT * FROM overview
