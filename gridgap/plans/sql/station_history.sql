WITH accepted AS (
  SELECT feed_token, row_number() OVER (ORDER BY feed_token) AS seq,
    lead(feed_token) OVER (ORDER BY feed_token) AS following
  FROM (
    SELECT e.feed_token FROM feed_envelopes e
    LEFT JOIN (SELECT envelope_id, count(*) AS n FROM station_records GROUP BY 1) r USING (envelope_id)
    GROUP BY 1 HAVING bool_and(e.total_results = coalesce(r.n, 0))
  )
), versions AS (
  SELECT DISTINCT feed_token, struct_pack(id := id, station_name := nullif(station_name, ''), updated_at := nullif(updated_at, '')::TIMESTAMPTZ,
    date_last_confirmed := nullif(date_last_confirmed, '')::DATE, latitude := latitude, longitude := longitude, street_address := nullif(street_address, ''),
    city := nullif(city, ''), state := nullif(state, ''), zip := nullif(zip, ''), ev_level1_evse_num := ev_level1_evse_num,
    ev_level2_evse_num := ev_level2_evse_num, ev_dc_fast_num := ev_dc_fast_num,
    ev_connector_types := CASE WHEN len(ev_connector_types) > 0 THEN array_to_string(ev_connector_types, ',') END,
    status_code := status_code, access_code := access_code, ev_network := nullif(ev_network, ''), ev_pricing := nullif(ev_pricing, ''),
    facility_type := nullif(facility_type, ''), open_date := nullif(open_date, '')::DATE) AS record
  FROM station_records
  WHERE fuel_type = 'ELEC' AND country = 'US' AND access_code = 'public' AND status_code IN ('E', 'P', 'T')
), placed AS (
  SELECT record, feed_token, seq, following, seq - row_number() OVER (PARTITION BY record ORDER BY seq) AS run
  FROM versions JOIN accepted USING (feed_token)
), spans AS (
  SELECT record, min(feed_token) AS valid_from, nullif(arg_max(coalesce(following, ''), seq), '') AS valid_to
  FROM placed GROUP BY record, run
)
SELECT unnest(record), valid_from, valid_to FROM spans
