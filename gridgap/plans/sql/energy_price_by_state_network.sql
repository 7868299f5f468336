-- Lowest and highest energy price of each priced station, and their medians per state and network.
WITH stations AS (
    SELECT d.state_fips, d.state_abbr, d.state_name, nullif(r.ev_network, '') AS ev_network,
           CAST(regexp_extract_all(r.ev_pricing, '(?i)\$([0-9]+(?:\.[0-9]+)?|\.[0-9]+) *(?:/|per) *kwh', 1) AS DOUBLE[]) AS prices
    FROM station_records r JOIN state_dim d ON upper(r.state) = d.state_abbr
    WHERE r.feed_token = (SELECT max(feed_token) FROM station_records)
      AND fuel_type = 'ELEC' AND country = 'US' AND access_code = 'public' AND status_code IN ('E', 'P', 'T')
),
placed AS (
    SELECT *, list_min(prices) AS low, list_max(prices) AS high, coalesce(len(prices), 0) > 0 AS priced,
           cume_dist() OVER (PARTITION BY state_fips, ev_network, coalesce(len(prices), 0) > 0 ORDER BY list_min(prices)) AS low_share,
           cume_dist() OVER (PARTITION BY state_fips, ev_network, coalesce(len(prices), 0) > 0 ORDER BY list_max(prices)) AS high_share
    FROM stations
)
SELECT state_fips, state_abbr, state_name, ev_network, count(*)::BIGINT AS stations,
       count(*) FILTER (WHERE priced)::BIGINT AS priced_stations,
       min(low) FILTER (WHERE priced AND low_share >= 0.5) AS median_low,
       min(high) FILTER (WHERE priced AND high_share >= 0.5) AS median_high
FROM placed
GROUP BY state_fips, state_abbr, state_name, ev_network
HAVING count(*) FILTER (WHERE priced) > 0
