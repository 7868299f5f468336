-- State codes of current in-scope stations that the dimension does not know.
WITH scoped AS (
    SELECT * FROM station_records
    WHERE feed_token = (SELECT max(feed_token) FROM station_records)
      AND fuel_type = 'ELEC' AND country = 'US' AND access_code = 'public'
      AND status_code IN ('E', 'P', 'T')
)
SELECT state, count(*)::BIGINT AS stations
FROM scoped s
WHERE NOT EXISTS (SELECT 1 FROM state_dim d WHERE d.state_abbr = upper(s.state))
GROUP BY state
