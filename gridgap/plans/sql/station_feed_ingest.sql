-- In-scope typed rows of the greatest accepted snapshot.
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
SELECT r.id, nullif(r.station_name, '') AS station_name, CAST(nullif(r.updated_at, '') AS TIMESTAMPTZ) AS updated_at,
       CAST(nullif(r.date_last_confirmed, '') AS DATE) AS date_last_confirmed, r.latitude, r.longitude,
       nullif(r.street_address, '') AS street_address, nullif(r.city, '') AS city, nullif(r.state, '') AS state,
       nullif(r.zip, '') AS zip, r.ev_level1_evse_num, r.ev_level2_evse_num, r.ev_dc_fast_num,
       CASE WHEN len(r.ev_connector_types) > 0 THEN array_to_string(r.ev_connector_types, ',') END AS ev_connector_types,
       nullif(r.status_code, '') AS status_code, nullif(r.access_code, '') AS access_code, nullif(r.ev_network, '') AS ev_network,
       nullif(r.ev_pricing, '') AS ev_pricing, nullif(r.facility_type, '') AS facility_type,
       CAST(nullif(r.open_date, '') AS DATE) AS open_date
FROM station_records r
WHERE r.feed_token = (SELECT max(feed_token) FROM status WHERE accepted)
  AND r.fuel_type = 'ELEC' AND r.country = 'US' AND r.access_code = 'public' AND r.status_code IN ('E', 'P', 'T')
