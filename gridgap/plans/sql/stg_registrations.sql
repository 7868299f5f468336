-- Registrations whose state name matches the dimension exactly.
SELECT d.state_fips, d.state_abbr, d.state_name, r.registration_year::INTEGER AS registration_year, r.bev_count, r.phev_count
FROM ev_registrations r JOIN state_dim d ON r.state_name = d.state_name
