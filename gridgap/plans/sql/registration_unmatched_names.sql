-- Registration names with no exact dimension match.
SELECT state_name, count(*)::BIGINT AS rows, min(registration_year)::INTEGER AS first_year,
       max(registration_year)::INTEGER AS last_year, sum(bev_count + phev_count)::BIGINT AS total_vehicles
FROM ev_registrations r
WHERE NOT EXISTS (SELECT 1 FROM state_dim d WHERE d.state_name = r.state_name)
GROUP BY state_name
