-- Dimension codes missing from the newest valid population response, and unknown codes in it.
WITH parsed AS (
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
SELECT d.state_fips, 'missing' AS issue FROM state_dim d
WHERE NOT EXISTS (SELECT 1 FROM raw_population p WHERE p.state_fips = d.state_fips)
UNION ALL
SELECT DISTINCT p.state_fips, 'unknown' AS issue FROM raw_population p
WHERE NOT EXISTS (SELECT 1 FROM state_dim d WHERE d.state_fips = p.state_fips)
