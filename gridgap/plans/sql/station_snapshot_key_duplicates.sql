-- Ids repeated within a snapshot and their distinct row counts.
WITH repeated AS (
    SELECT feed_token, id, count(*)::BIGINT AS rows FROM station_records GROUP BY 1, 2 HAVING count(*) > 1
),
distinct_rows AS (
    SELECT feed_token, id, count(*)::BIGINT AS distinct_rows FROM (SELECT DISTINCT * FROM station_records) GROUP BY 1, 2
)
SELECT r.feed_token, r.id, r.rows, d.distinct_rows FROM repeated r JOIN distinct_rows d USING (feed_token, id)
