-- Polls whose usable token differs from the previously stored token.
WITH usable AS (
    SELECT poll_id, polled_at, body ->> '$.last_updated' AS token
    FROM feed_polls
    WHERE http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
      AND json_type(body, '$.last_updated') = 'VARCHAR'
),
gated AS (
    SELECT *, lag(token) OVER (ORDER BY polled_at, poll_id) AS stored FROM usable
)
SELECT poll_id, polled_at, token, row_number() OVER (ORDER BY polled_at, poll_id)::INTEGER AS load_seq
FROM gated WHERE stored IS NULL OR token <> stored
