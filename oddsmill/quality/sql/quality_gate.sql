-- The checks on silver.
WITH checks (check_name, blocking, observed) AS (
    SELECT 'events_not_empty', true, count(*) FROM silver_events
    UNION ALL SELECT 'markets_not_empty', true, count(*) FROM silver_markets
    UNION ALL SELECT 'series_not_empty', true, count(*) FROM silver_series
    UNION ALL SELECT 'events_null_key', true, count(*) FROM silver_events WHERE event_id IS NULL
    UNION ALL SELECT 'markets_null_key', true, count(*)
        FROM silver_markets WHERE condition_id IS NULL
    UNION ALL SELECT 'markets_without_event', false, count(*)
        FROM silver_markets ANTI JOIN silver_events USING (event_id)
    UNION ALL SELECT 'links_without_event', false, count(*)
        FROM silver_event_series ANTI JOIN silver_events USING (event_id)
    UNION ALL SELECT 'links_without_series', false, count(*)
        FROM silver_event_series ANTI JOIN silver_series USING (series_id)
    UNION ALL SELECT 'events_with_several_primaries', false, count(*) FROM (
        SELECT event_id FROM silver_event_series WHERE is_primary GROUP BY 1 HAVING count(*) > 1
    )
)
SELECT *, if(check_name LIKE '%not_empty', observed > 0, observed = 0) AS passed FROM checks
