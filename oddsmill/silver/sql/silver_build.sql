-- What each run inserts, updates and rejects in each silver table.
-- uses: typed_series, typed_events, typed_markets, listed_series, silver_rejects
WITH written AS (
    SELECT 'series' AS table_name, [series_id] AS key, run_id FROM typed_series
    UNION SELECT 'events', [event_id], run_id FROM typed_events
    UNION SELECT 'event_series', [event_id, series_id], run_id FROM listed_series
    UNION SELECT 'markets', [condition_id], run_id FROM typed_markets
    UNION SELECT 'series', [series_id], NULL FROM silver_series
    UNION SELECT 'events', [event_id], NULL FROM silver_events
    UNION SELECT 'event_series', [event_id, series_id], NULL FROM silver_event_series
    UNION SELECT 'markets', [condition_id], NULL FROM silver_markets
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY table_name, key ORDER BY run_id NULLS FIRST) AS n
    FROM written
), grid AS (
    SELECT run_id, unnest(['series', 'events', 'event_series', 'markets']) AS table_name
    FROM (SELECT DISTINCT run_id FROM bronze_documents)
)
SELECT run_id, table_name, count(*) FILTER (n = 1) AS inserted, count(*) FILTER (n > 1) AS updated,
    (SELECT count(*) FROM silver_rejects AS r
        WHERE r.run_id = grid.run_id AND r.table_name = 'raw_' || grid.table_name) AS rejected
FROM grid LEFT JOIN numbered USING (run_id, table_name)
GROUP BY run_id, table_name
