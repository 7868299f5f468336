-- Ids with one status per snapshot whose status changed from the previous snapshot.
WITH seqs AS (
    SELECT feed_token, row_number() OVER (ORDER BY feed_token) AS seq FROM (SELECT DISTINCT feed_token FROM station_records)
),
per_id AS (
    SELECT s.seq, r.id, min(nullif(r.status_code, '')) AS status,
           count(*) AS n, count(*) FILTER (WHERE nullif(r.status_code, '') IS NULL) AS nulls,
           count(DISTINCT nullif(r.status_code, '')) AS kinds
    FROM station_records r JOIN seqs s USING (feed_token)
    GROUP BY 1, 2
),
single AS (SELECT * FROM per_id WHERE nulls = n OR (nulls = 0 AND kinds = 1))
SELECT t.feed_token, b.status AS from_status, a.status AS to_status, count(*)::BIGINT AS stations
FROM single a JOIN single b ON a.id = b.id AND a.seq = b.seq + 1
JOIN seqs t ON t.seq = a.seq
WHERE a.status IS DISTINCT FROM b.status
GROUP BY 1, 2, 3
