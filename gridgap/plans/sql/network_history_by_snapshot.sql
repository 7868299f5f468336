-- In-scope stations, distinct ids and ports per snapshot and network.
SELECT feed_token, ev_network, count(*)::BIGINT AS stations, count(DISTINCT id)::BIGINT AS distinct_ids,
       sum(coalesce(ev_level1_evse_num, 0) + coalesce(ev_level2_evse_num, 0) + coalesce(ev_dc_fast_num, 0))::BIGINT AS total_ports
FROM station_records
WHERE fuel_type = 'ELEC' AND country = 'US' AND access_code = 'public' AND status_code IN ('E', 'P', 'T')
  AND ev_network IS NOT NULL AND ev_network <> ''
GROUP BY 1, 2
