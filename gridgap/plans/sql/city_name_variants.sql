-- Normalized cities arriving under several raw spellings.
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
named AS (
    SELECT state_fips, state_abbr, state_name, city AS raw_city,
           array_to_string(list_transform(string_split(lower(trim(city, ' ')), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS city
    FROM stations WHERE length(trim(city, ' ')) > 0
)
SELECT state_fips, state_abbr, state_name, city, count(DISTINCT raw_city)::BIGINT AS variants,
       list_sort(list_distinct(list(raw_city))) AS raw_values, count(*)::BIGINT AS stations
FROM named GROUP BY state_fips, state_abbr, state_name, city
HAVING count(DISTINCT raw_city) > 1
