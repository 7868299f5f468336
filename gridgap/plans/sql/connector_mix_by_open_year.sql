-- Stations offering each connector type against all stations opened in the state and year.
WITH opened AS (
    SELECT d.state_fips, d.state_abbr, d.state_name, year(CAST(nullif(r.open_date, '') AS DATE))::INT AS open_year, r.ev_connector_types
    FROM station_records r JOIN state_dim d ON upper(r.state) = d.state_abbr
    WHERE r.feed_token = (SELECT max(feed_token) FROM station_records)
      AND fuel_type = 'ELEC' AND country = 'US' AND access_code = 'public' AND status_code IN ('E', 'T') AND open_date <> ''
),
total AS (SELECT state_fips, open_year, count(*)::BIGINT AS opened_stations FROM opened GROUP BY ALL),
offered AS (
    SELECT state_fips, state_abbr, state_name, open_year,
           unnest(list_distinct(list_filter(ev_connector_types, lambda x: x IS NOT NULL AND x <> ''))) AS connector_type
    FROM opened
),
counted AS (SELECT *, count(*)::BIGINT AS stations FROM offered GROUP BY ALL)
SELECT c.*, t.opened_stations, c.stations / t.opened_stations AS share
FROM counted c JOIN total t USING (state_fips, open_year)
