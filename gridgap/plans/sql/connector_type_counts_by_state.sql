-- Stations per state and connector type, with their DC fast ports.
WITH scoped AS (
    SELECT * FROM station_records
    WHERE feed_token = (SELECT max(feed_token) FROM station_records)
      AND fuel_type = 'ELEC' AND country = 'US' AND access_code = 'public'
      AND status_code IN ('E', 'P', 'T')
),
kinds AS (
    SELECT d.state_fips, d.state_abbr, d.state_name, s.ev_dc_fast_num,
           unnest(list_distinct(list_filter(s.ev_connector_types, lambda x: x IS NOT NULL AND x <> ''))) AS connector_type
    FROM scoped s JOIN state_dim d ON upper(s.state) = d.state_abbr
)
SELECT state_fips, state_abbr, state_name, connector_type, count(*)::BIGINT AS stations,
       sum(coalesce(ev_dc_fast_num, 0))::BIGINT AS dcfast_ports
FROM kinds GROUP BY ALL
