-- Ids added, removed or changed between consecutive snapshots.
WITH seqs AS (
    SELECT feed_token, row_number() OVER (ORDER BY feed_token) AS seq FROM (SELECT DISTINCT feed_token FROM station_records)
),
v AS (
    SELECT DISTINCT s.seq, r.id, struct_pack(id, station_name, updated_at, date_last_confirmed, latitude, longitude, street_address, city, state, zip, ev_level1_evse_num, ev_level2_evse_num, ev_dc_fast_num, ev_connector_types, status_code, access_code, ev_network, ev_pricing, facility_type, open_date, fuel_type, country, access_days_time, intersection_directions, station_phone, owner_type_code) AS row
    FROM station_records r JOIN seqs s USING (feed_token)
),
sizes AS (SELECT seq, id, count(*) AS n FROM v GROUP BY 1, 2),
common AS (
    SELECT a.seq, a.id, count(*) AS c FROM v a JOIN v b
      ON a.id = b.id AND a.seq = b.seq + 1 AND a.row IS NOT DISTINCT FROM b.row
    GROUP BY 1, 2
),
pairs AS (
    SELECT coalesce(cur.seq, prev.seq + 1) AS seq, coalesce(cur.id, prev.id) AS id, cur.n AS n_now, prev.n AS n_before
    FROM sizes cur FULL OUTER JOIN sizes prev ON cur.id = prev.id AND cur.seq = prev.seq + 1
),
labelled AS (
    SELECT p.seq, p.id,
           CASE WHEN n_before IS NULL THEN 'added'
                WHEN n_now IS NULL THEN 'removed'
                WHEN coalesce(c.c, 0) <> n_now OR coalesce(c.c, 0) <> n_before THEN 'changed' END AS change_type
    FROM pairs p LEFT JOIN common c ON c.seq = p.seq AND c.id = p.id
    WHERE p.seq > 1 AND p.seq <= (SELECT max(seq) FROM seqs)
)
SELECT t.feed_token, pt.feed_token AS previous_token, l.id, l.change_type
FROM labelled l JOIN seqs t ON t.seq = l.seq JOIN seqs pt ON pt.seq = l.seq - 1
WHERE l.change_type IS NOT NULL
