-- Station master over accepted snapshots.
WITH env AS (
    SELECT e.feed_token, e.envelope_id, e.total_results,
           (SELECT count(*) FROM station_records r WHERE r.envelope_id = e.envelope_id) AS received
    FROM feed_envelopes e
),
status AS (
    SELECT feed_token, count(*)::BIGINT AS envelopes, sum(total_results)::BIGINT AS declared_records,
           sum(received)::BIGINT AS received_records,
           count(*) FILTER (WHERE total_results <> received)::BIGINT AS bad_envelopes,
           count(*) FILTER (WHERE total_results <> received) = 0 AS accepted
    FROM env GROUP BY feed_token
),
acc AS (
    SELECT r.*, CAST(nullif(r.updated_at, '') AS TIMESTAMPTZ) AS ts FROM station_records r
    WHERE r.feed_token IN (SELECT feed_token FROM status WHERE accepted)
),
spans AS (SELECT id, min(feed_token) AS first_seen_token, max(feed_token) AS last_seen_token FROM acc GROUP BY id),
latest AS (
    SELECT a.id, nullif(a.status_code, '') AS status_code, CAST(nullif(a.open_date, '') AS DATE) AS open_date, a.ts AS updated_at,
           row_number() OVER (PARTITION BY a.id ORDER BY a.ts DESC NULLS LAST, nullif(a.status_code, '') DESC NULLS LAST,
                                                     CAST(nullif(a.open_date, '') AS DATE) DESC NULLS LAST) AS rn
    FROM acc a JOIN spans s ON s.id = a.id AND a.feed_token = s.last_seen_token
)
SELECT s.id, s.first_seen_token, s.last_seen_token,
       s.last_seen_token = (SELECT max(feed_token) FROM status WHERE accepted) AS is_current,
       l.status_code, l.open_date, l.updated_at
FROM spans s JOIN latest l ON l.id = s.id AND l.rn = 1
