-- What the daily run does for the newest poll.
WITH parsed AS (
    SELECT poll_id, polled_at,
           CASE WHEN http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
                     AND json_type(body, '$.last_updated') = 'VARCHAR' THEN body ->> '$.last_updated' END AS token
    FROM feed_polls
),
target AS (SELECT * FROM parsed WHERE poll_id = (SELECT max(poll_id) FROM feed_polls)),
stored AS (
    SELECT p.token FROM parsed p, target t
    WHERE p.token IS NOT NULL AND (p.polled_at < t.polled_at OR (p.polled_at = t.polled_at AND p.poll_id < t.poll_id))
    ORDER BY p.polled_at DESC, p.poll_id DESC LIMIT 1
),
env AS (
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
)
SELECT t.poll_id, t.token,
       CASE WHEN t.token IS NULL THEN 'failed'
            WHEN t.token = (SELECT token FROM stored) THEN 'skipped'
            WHEN coalesce((SELECT accepted FROM status s WHERE s.feed_token = t.token), false) THEN 'loaded'
            ELSE 'failed' END AS action
FROM target t
