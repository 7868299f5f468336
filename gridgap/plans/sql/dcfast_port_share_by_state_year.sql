-- DC fast share of new and cumulative ports per state and year, 1995 to 2026.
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
)
SELECT state_fips, state_abbr, state_name, vintage_year, new_total_ports, new_dcfast_ports,
       CASE WHEN new_total_ports > 0 THEN new_dcfast_ports::DOUBLE / new_total_ports END AS new_dcfast_share,
       cumulative_total_ports, cumulative_dcfast_ports,
       CASE WHEN cumulative_total_ports > 0 THEN cumulative_dcfast_ports::DOUBLE / cumulative_total_ports END AS cumulative_dcfast_share
FROM state_year
