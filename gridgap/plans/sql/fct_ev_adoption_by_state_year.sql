-- Vehicle totals, shares and growth per state and year.
WITH adoption AS (
    SELECT d.state_fips, d.state_abbr, d.state_name, r.registration_year::INTEGER AS registration_year,
           r.bev_count, r.phev_count, (r.bev_count + r.phev_count)::BIGINT AS total_ev_count,
           CASE WHEN r.bev_count + r.phev_count > 0 THEN r.bev_count::DOUBLE / (r.bev_count + r.phev_count) END AS bev_share,
           CASE WHEN r.bev_count + r.phev_count > 0 THEN r.phev_count::DOUBLE / (r.bev_count + r.phev_count) END AS phev_share,
           lag(r.bev_count + r.phev_count) OVER (PARTITION BY d.state_fips ORDER BY r.registration_year, r.bev_count, r.phev_count)::BIGINT AS prior_year_total
    FROM ev_registrations r JOIN state_dim d ON r.state_name = d.state_name
),
adoption_growth AS (
    SELECT *, CASE WHEN prior_year_total > 0 THEN (total_ev_count - prior_year_total)::DOUBLE * 100 / prior_year_total END AS yoy_growth_pct
    FROM adoption
)
SELECT * FROM adoption_growth
