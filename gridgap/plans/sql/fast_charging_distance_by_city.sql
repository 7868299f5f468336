WITH stations AS (
  SELECT d.state_fips, d.state_abbr, d.state_name, s.latitude AS lat, s.longitude AS lon, trim(s.city, ' ') AS city,
    s.status_code = 'E' AND coalesce(s.ev_dc_fast_num, 0) > 0 AS fast
  FROM station_records s JOIN state_dim d ON upper(s.state) = d.state_abbr
  WHERE s.feed_token = (SELECT max(feed_token) FROM station_records)
    AND s.fuel_type = 'ELEC' AND s.country = 'US' AND s.access_code = 'public' AND s.status_code IN ('E', 'P', 'T')
    AND s.latitude BETWEEN -90 AND 90 AND s.longitude BETWEEN -180 AND 180
), targets AS (
  SELECT DISTINCT lat, lon FROM stations WHERE fast
), places AS (
  SELECT DISTINCT lat, lon FROM stations WHERE city <> ''
), distances AS (
  SELECT p.lat, p.lon, min(2 * 6371.0088 * asin(least(1, sqrt(
    pow(sin(radians(t.lat - p.lat) / 2), 2) + cos(radians(p.lat)) * cos(radians(t.lat)) * pow(sin(radians(t.lon - p.lon) / 2), 2))))) AS km
  FROM places p, targets t GROUP BY ALL
), named AS (
  SELECT state_fips, state_abbr, state_name, lat, lon,
    array_to_string(list_transform(string_split(city, ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS city
  FROM stations WHERE city <> ''
)
SELECT state_fips, state_abbr, state_name, city, count(*) AS stations, min(km) AS nearest_km, avg(km) AS mean_km, max(km) AS farthest_km
FROM named LEFT JOIN distances USING (lat, lon)
GROUP BY ALL
