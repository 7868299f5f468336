-- The 21 declared checks of the staging views.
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
registrations AS (
    SELECT d.state_fips, d.state_abbr, d.state_name, r.registration_year, r.bev_count, r.phev_count
    FROM ev_registrations r JOIN state_dim d ON r.state_name = d.state_name
),
checks AS (
    SELECT 'stg_stations' AS model, 'not_null' AS check_name, 'station_id' AS column_name, (SELECT count(*) FROM stations WHERE station_id IS NULL) AS failures
    UNION ALL
    SELECT 'stg_stations' AS model, 'not_null' AS check_name, 'updated_at' AS column_name, (SELECT count(*) FROM stations WHERE updated_at IS NULL) AS failures
    UNION ALL
    SELECT 'stg_stations' AS model, 'not_null' AS check_name, 'latitude' AS column_name, (SELECT count(*) FROM stations WHERE latitude IS NULL) AS failures
    UNION ALL
    SELECT 'stg_stations' AS model, 'not_null' AS check_name, 'longitude' AS column_name, (SELECT count(*) FROM stations WHERE longitude IS NULL) AS failures
    UNION ALL
    SELECT 'stg_stations' AS model, 'not_null' AS check_name, 'state_abbr' AS column_name, (SELECT count(*) FROM stations WHERE state_abbr IS NULL) AS failures
    UNION ALL
    SELECT 'stg_stations' AS model, 'not_null' AS check_name, 'status_code' AS column_name, (SELECT count(*) FROM stations WHERE status_code IS NULL) AS failures
    UNION ALL
    SELECT 'stg_stations' AS model, 'accepted_values' AS check_name, 'status_code' AS column_name, (SELECT count(*) FROM stations WHERE status_code IS NOT NULL AND status_code NOT IN ('E', 'P', 'T')) AS failures
    UNION ALL
    SELECT 'stg_population' AS model, 'not_null' AS check_name, 'state_fips' AS column_name, (SELECT count(*) FROM population WHERE state_fips IS NULL) AS failures
    UNION ALL
    SELECT 'stg_population' AS model, 'not_null' AS check_name, 'state_name' AS column_name, (SELECT count(*) FROM population WHERE state_name IS NULL) AS failures
    UNION ALL
    SELECT 'stg_population' AS model, 'not_null' AS check_name, 'population' AS column_name, (SELECT count(*) FROM population WHERE population IS NULL) AS failures
    UNION ALL
    SELECT 'stg_population' AS model, 'not_null' AS check_name, 'acs_year' AS column_name, (SELECT count(*) FROM population WHERE acs_year IS NULL) AS failures
    UNION ALL
    SELECT 'stg_population' AS model, 'expression' AS check_name, 'population' AS column_name, (SELECT count(*) FROM population WHERE NOT (population > 0)) AS failures
    UNION ALL
    SELECT 'stg_registrations' AS model, 'not_null' AS check_name, 'state_name' AS column_name, (SELECT count(*) FROM registrations WHERE state_name IS NULL) AS failures
    UNION ALL
    SELECT 'stg_registrations' AS model, 'not_null' AS check_name, 'registration_year' AS column_name, (SELECT count(*) FROM registrations WHERE registration_year IS NULL) AS failures
    UNION ALL
    SELECT 'stg_registrations' AS model, 'not_null' AS check_name, 'bev_count' AS column_name, (SELECT count(*) FROM registrations WHERE bev_count IS NULL) AS failures
    UNION ALL
    SELECT 'stg_registrations' AS model, 'not_null' AS check_name, 'phev_count' AS column_name, (SELECT count(*) FROM registrations WHERE phev_count IS NULL) AS failures
    UNION ALL
    SELECT 'stg_registrations' AS model, 'expression' AS check_name, 'bev_count' AS column_name, (SELECT count(*) FROM registrations WHERE NOT (bev_count >= 0)) AS failures
    UNION ALL
    SELECT 'stg_registrations' AS model, 'expression' AS check_name, 'phev_count' AS column_name, (SELECT count(*) FROM registrations WHERE NOT (phev_count >= 0)) AS failures
    UNION ALL
    SELECT 'stg_stations', 'unique', 'station_id', (SELECT count(*) FROM (SELECT station_id FROM stations WHERE station_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL
    SELECT 'stg_population', 'unique', 'state_fips', (SELECT count(*) FROM (SELECT state_fips FROM population WHERE state_fips IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL
    SELECT 'stg_registrations', 'unique_combination', 'state_name,registration_year', (SELECT count(*) FROM (SELECT state_name, registration_year FROM registrations GROUP BY ALL HAVING count(*) > 1))
)
SELECT model, check_name, column_name, failures::BIGINT AS failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM checks
