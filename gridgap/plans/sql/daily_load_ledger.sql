-- One row per day on which pages arrived, judged on all pages received by then.
WITH page AS (
    SELECT e.envelope_id, e.feed_token, CAST(e.received_at AT TIME ZONE 'UTC' AS DATE) AS day, count(r.envelope_id) AS records,
           e.total_results <> count(r.envelope_id) AS bad
    FROM feed_envelopes e LEFT JOIN station_records r USING (envelope_id)
    GROUP BY e.envelope_id, e.feed_token, e.received_at, e.total_results
),
announced AS (SELECT feed_token, sum(page_count) AS page_count FROM feed_manifests GROUP BY feed_token),
standing AS (
    SELECT d.day, p.feed_token, coalesce(count(*) = any_value(a.page_count), false) AS whole, bool_or(p.bad) AS bad
    FROM (SELECT DISTINCT day FROM page) d JOIN page p ON p.day <= d.day LEFT JOIN announced a USING (feed_token)
    GROUP BY d.day, p.feed_token
)
SELECT day AS load_date, count(*)::BIGINT AS new_pages, sum(records)::BIGINT AS new_records,
       count(*) FILTER (WHERE bad)::BIGINT AS bad_pages,
       (SELECT count(*) FROM standing s WHERE s.day = page.day AND NOT s.whole)::BIGINT AS waiting_snapshots,
       (SELECT max(feed_token) FROM standing s WHERE s.day = page.day AND s.whole AND NOT s.bad) AS published_token
FROM page
GROUP BY day
