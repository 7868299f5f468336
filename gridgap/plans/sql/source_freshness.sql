-- Freshness of stations and population as of 2026-04-25 00:00 UTC.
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
newest AS (
    SELECT 'stations' AS source, max(CAST(nullif(updated_at, '') AS TIMESTAMPTZ)) AS newest, 2 AS warn_days, 7 AS error_days
    FROM station_records WHERE feed_token = (SELECT max(feed_token) FROM station_records)
    UNION ALL
    SELECT 'population', fetched_at, 400, 730 FROM chosen
),
aged AS (
    SELECT *, epoch_us(TIMESTAMPTZ '2026-04-25 00:00:00+00') - epoch_us(newest) AS age_us FROM newest
)
SELECT source, newest, floor(age_us / 1000000)::BIGINT AS age_seconds,
       CASE WHEN age_us > error_days * 86400000000 THEN 'error'
            WHEN age_us > warn_days * 86400000000 THEN 'warn' ELSE 'pass' END AS status
FROM aged
