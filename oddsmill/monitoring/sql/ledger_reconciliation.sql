-- Recorded counters against stored rows.
WITH held AS (
    SELECT run_id, 'events_fetched' AS counter FROM raw_events
    UNION ALL SELECT run_id, 'markets_fetched' FROM raw_markets
    UNION ALL SELECT run_id, 'series_fetched' FROM raw_series
    UNION ALL SELECT run_id, entity_type || 's_failed' FROM fetch_errors
), grid AS (
    SELECT run_id, status,
        unnest(['events_fetched', 'markets_fetched', 'series_fetched',
            'events_failed', 'markets_failed']) AS counter,
        unnest([events_fetched, markets_fetched, series_fetched,
            events_failed, markets_failed])::BIGINT AS recorded
    FROM etl_runs FULL JOIN (SELECT DISTINCT run_id FROM held) USING (run_id)
)
SELECT run_id, counter, status, recorded, count(held.run_id) AS stored,
    recorded - count(held.run_id) AS difference
FROM grid LEFT JOIN held USING (run_id, counter)
GROUP BY 1, 2, 3, 4
