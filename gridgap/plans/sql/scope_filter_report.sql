-- First scope rule failed by each record of the newest snapshot.
WITH reasons AS (
    SELECT CASE WHEN NOT coalesce(nullif(fuel_type, '') = 'ELEC', false) THEN 'fuel_type'
                WHEN NOT coalesce(nullif(country, '') = 'US', false) THEN 'country'
                WHEN NOT coalesce(nullif(access_code, '') = 'public', false) THEN 'access_code'
                WHEN NOT coalesce(nullif(status_code, '') IN ('E', 'P', 'T'), false) THEN 'status_code'
                ELSE 'kept' END AS reason
    FROM station_records WHERE feed_token = (SELECT max(feed_token) FROM station_records)
)
SELECT x.reason, (SELECT count(*) FROM reasons r WHERE r.reason = x.reason)::BIGINT AS rows
FROM (VALUES ('fuel_type'), ('country'), ('access_code'), ('status_code'), ('kept')) x(reason)
