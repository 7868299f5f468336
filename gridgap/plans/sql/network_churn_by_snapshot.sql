-- In-scope station ids each network gains and loses between consecutive snapshots.
WITH seqs AS (
    SELECT feed_token, row_number() OVER (ORDER BY feed_token) AS seq FROM (SELECT DISTINCT feed_token FROM station_records)
),
listed AS (
    SELECT DISTINCT s.seq, r.ev_network, r.id
    FROM station_records r JOIN seqs s USING (feed_token)
    WHERE r.fuel_type = 'ELEC' AND r.country = 'US' AND r.access_code = 'public' AND r.status_code IN ('E', 'P', 'T')
      AND r.ev_network IS NOT NULL AND r.ev_network <> ''
),
pairs AS (
    SELECT coalesce(cur.seq, prev.seq + 1) AS seq, coalesce(cur.ev_network, prev.ev_network) AS ev_network,
           cur.id IS NOT NULL AS now_listed, prev.id IS NOT NULL AS before_listed
    FROM listed cur FULL OUTER JOIN listed prev
      ON cur.seq = prev.seq + 1 AND cur.ev_network = prev.ev_network AND cur.id = prev.id
)
SELECT t.feed_token, pt.feed_token AS previous_token, p.ev_network,
       count(*) FILTER (WHERE now_listed)::BIGINT AS stations_now,
       count(*) FILTER (WHERE now_listed AND NOT before_listed)::BIGINT AS gained,
       count(*) FILTER (WHERE before_listed AND NOT now_listed)::BIGINT AS lost
FROM pairs p JOIN seqs t ON t.seq = p.seq JOIN seqs pt ON pt.seq = p.seq - 1
GROUP BY 1, 2, 3
