WITH docs AS (
  SELECT page_id, feed_token, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM station_pages
), records AS (
  SELECT page_id, feed_token, unnest(from_json(doc->'fuel_stations', '["JSON"]')) AS r
  FROM docs WHERE json_type(doc->'fuel_stations') = 'ARRAY'
), fields(name, types) AS (
  VALUES ('id', ['UBIGINT', 'BIGINT', 'NULL']), ('ev_level1_evse_num', ['UBIGINT', 'BIGINT', 'NULL']),
    ('ev_level2_evse_num', ['UBIGINT', 'BIGINT', 'NULL']), ('ev_dc_fast_num', ['UBIGINT', 'BIGINT', 'NULL']),
    ('latitude', ['UBIGINT', 'BIGINT', 'DOUBLE', 'NULL']), ('longitude', ['UBIGINT', 'BIGINT', 'DOUBLE', 'NULL']),
    ('station_name', ['VARCHAR', 'NULL']), ('updated_at', ['VARCHAR', 'NULL']), ('date_last_confirmed', ['VARCHAR', 'NULL']),
    ('street_address', ['VARCHAR', 'NULL']), ('city', ['VARCHAR', 'NULL']), ('state', ['VARCHAR', 'NULL']),
    ('zip', ['VARCHAR', 'NULL']), ('status_code', ['VARCHAR', 'NULL']), ('access_code', ['VARCHAR', 'NULL']),
    ('ev_network', ['VARCHAR', 'NULL']), ('ev_pricing', ['VARCHAR', 'NULL']), ('facility_type', ['VARCHAR', 'NULL']),
    ('open_date', ['VARCHAR', 'NULL'])
), faulty AS (
  SELECT feed_token FROM docs
  WHERE doc IS NULL OR coalesce(json_type(doc->'fuel_stations'), '') <> 'ARRAY'
    OR coalesce(json_type(doc->'total_results'), '') NOT IN ('UBIGINT', 'BIGINT')
    OR (doc->>'total_results')::BIGINT <> json_array_length(doc->'fuel_stations')
  UNION
  SELECT feed_token FROM records, fields WHERE NOT coalesce(list_contains(types, json_type(r, '$.' || name)), false)
  UNION
  SELECT feed_token FROM records
  WHERE (r->>'open_date' <> '' AND try_cast(r->>'open_date' AS DATE) IS NULL)
    OR (r->>'date_last_confirmed' <> '' AND try_cast(r->>'date_last_confirmed' AS DATE) IS NULL)
    OR (r->>'updated_at' <> '' AND try_cast(r->>'updated_at' AS TIMESTAMPTZ) IS NULL)
    OR coalesce(json_type(r->'ev_connector_types'), 'NULL') NOT IN ('ARRAY', 'NULL')
), accepted AS (
  SELECT feed_token FROM station_pages
  WHERE feed_token NOT IN (SELECT feed_token FROM faulty)
  GROUP BY feed_token
  HAVING count(*) = (SELECT sum(page_count) FROM feed_manifests m WHERE m.feed_token = station_pages.feed_token)
)
SELECT (r->>'id')::BIGINT AS id, nullif(r->>'station_name', '') AS station_name,
  nullif(r->>'updated_at', '')::TIMESTAMPTZ AS updated_at, nullif(r->>'date_last_confirmed', '')::DATE AS date_last_confirmed,
  (r->>'latitude')::DOUBLE AS latitude, (r->>'longitude')::DOUBLE AS longitude,
  nullif(r->>'street_address', '') AS street_address, nullif(r->>'city', '') AS city, nullif(r->>'state', '') AS state,
  nullif(r->>'zip', '') AS zip, (r->>'ev_level1_evse_num')::BIGINT AS ev_level1_evse_num,
  (r->>'ev_level2_evse_num')::BIGINT AS ev_level2_evse_num, (r->>'ev_dc_fast_num')::BIGINT AS ev_dc_fast_num,
  nullif(array_to_string(from_json(r->'ev_connector_types', '["VARCHAR"]'), ','), '') AS ev_connector_types,
  r->>'status_code' AS status_code, r->>'access_code' AS access_code, nullif(r->>'ev_network', '') AS ev_network,
  nullif(r->>'ev_pricing', '') AS ev_pricing, nullif(r->>'facility_type', '') AS facility_type, nullif(r->>'open_date', '')::DATE AS open_date
FROM records
WHERE feed_token = (SELECT max(feed_token) FROM accepted)
  AND r->>'fuel_type' = 'ELEC' AND r->>'country' = 'US' AND r->>'access_code' = 'public' AND r->>'status_code' IN ('E', 'P', 'T')
