-- Station series beside same-year vehicles and latest population, 1995 to 2026.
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
series AS (
    SELECT state_fips, year(open_date)::INTEGER AS vintage_year,
           count(*)::BIGINT AS new_stations,
           sum(coalesce(ev_level1_evse_num, 0))::BIGINT AS new_level1_ports,
           sum(coalesce(ev_level2_evse_num, 0))::BIGINT AS new_level2_ports,
           sum(coalesce(ev_dc_fast_num, 0))::BIGINT AS new_dcfast_ports,
           sum(coalesce(ev_level1_evse_num, 0) + coalesce(ev_level2_evse_num, 0) + coalesce(ev_dc_fast_num, 0))::BIGINT AS new_total_ports
    FROM stations
    WHERE open_date IS NOT NULL AND status_code IN ('E', 'T')
    GROUP BY 1, 2
),
dense AS (
    SELECT d.state_fips, d.state_abbr, d.state_name, g.y::INTEGER AS vintage_year,
           coalesce(s.new_stations, 0)::BIGINT AS new_stations,
           coalesce(s.new_level1_ports, 0)::BIGINT AS new_level1_ports,
           coalesce(s.new_level2_ports, 0)::BIGINT AS new_level2_ports,
           coalesce(s.new_dcfast_ports, 0)::BIGINT AS new_dcfast_ports,
           coalesce(s.new_total_ports, 0)::BIGINT AS new_total_ports
    FROM (SELECT *, unnest(range(1995, 2027)) AS y FROM state_dim) g
    JOIN state_dim d ON d.state_fips = g.state_fips
    LEFT JOIN series s ON s.state_fips = d.state_fips AND s.vintage_year = g.y
),
state_year AS (
    SELECT *,
           sum(new_stations) OVER w::BIGINT AS cumulative_stations,
           sum(new_level1_ports) OVER w::BIGINT AS cumulative_level1_ports,
           sum(new_level2_ports) OVER w::BIGINT AS cumulative_level2_ports,
           sum(new_dcfast_ports) OVER w::BIGINT AS cumulative_dcfast_ports,
           sum(new_total_ports) OVER w::BIGINT AS cumulative_total_ports
    FROM dense
    WINDOW w AS (PARTITION BY state_fips ORDER BY vintage_year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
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
)
SELECT s.state_fips, s.state_abbr, s.state_name, s.vintage_year AS year,
       s.new_stations, s.new_level1_ports, s.new_level2_ports, s.new_dcfast_ports, s.new_total_ports,
       s.cumulative_stations, s.cumulative_level1_ports, s.cumulative_level2_ports, s.cumulative_dcfast_ports, s.cumulative_total_ports,
       a.bev_count, a.phev_count, a.total_ev_count, a.yoy_growth_pct AS ev_yoy_growth_pct,
       p.population AS population_latest, p.acs_year AS population_year,
       CASE WHEN p.population > 0 THEN s.cumulative_stations::DOUBLE * 100000 / p.population END AS cumulative_stations_per_100k_pop,
       CASE WHEN s.cumulative_stations > 0 THEN a.total_ev_count::DOUBLE / s.cumulative_stations END AS evs_per_station,
       s.prior AS prior_year_cumulative_stations,
       CASE WHEN s.prior > 0 THEN (s.cumulative_stations - s.prior)::DOUBLE * 100 / s.prior END AS stations_yoy_growth_pct
FROM (SELECT *, lag(cumulative_stations) OVER (PARTITION BY state_fips ORDER BY vintage_year) AS prior FROM state_year) s
LEFT JOIN (SELECT * FROM adoption_growth QUALIFY row_number() OVER (PARTITION BY state_fips, registration_year ORDER BY bev_count DESC, phev_count DESC, yoy_growth_pct DESC NULLS LAST) = 1) a
  ON a.state_fips = s.state_fips AND a.registration_year = s.vintage_year
LEFT JOIN (SELECT * FROM population QUALIFY row_number() OVER (PARTITION BY state_fips ORDER BY acs_year DESC, population DESC) = 1) p
  ON p.state_fips = s.state_fips
