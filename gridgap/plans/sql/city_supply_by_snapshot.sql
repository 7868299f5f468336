-- Stations and ports per snapshot, state and normalized city.
WITH named AS (
    SELECT r.feed_token, d.state_fips, d.state_abbr, d.state_name,
           array_to_string(list_transform(string_split(lower(trim(r.city, ' ')), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS city,
           coalesce(ev_level1_evse_num, 0) + coalesce(ev_level2_evse_num, 0) + coalesce(ev_dc_fast_num, 0) AS ports
    FROM station_records r JOIN state_dim d ON upper(r.state) = d.state_abbr
    WHERE fuel_type = 'ELEC' AND country = 'US' AND access_code = 'public' AND status_code IN ('E', 'P', 'T')
      AND length(trim(r.city, ' ')) > 0
)
SELECT feed_token, state_fips, state_abbr, state_name, city, count(*)::BIGINT AS stations, sum(ports)::BIGINT AS total_ports
FROM named GROUP BY ALL
