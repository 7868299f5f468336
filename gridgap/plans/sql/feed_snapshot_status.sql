-- Declared against received records per snapshot.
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
)
SELECT * FROM status
