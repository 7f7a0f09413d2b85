-- Repeated keys and missing required values in each stored table.
WITH stored (table_name, key, required) AS (
    SELECT 'etl_runs', [run_id], started_at || status FROM etl_runs
    UNION ALL SELECT 'raw_series', [run_id, series_id],
        source_endpoint || ingested_at || raw_payload FROM raw_series
    UNION ALL SELECT 'raw_events', [run_id, event_id],
        source_endpoint || ingested_at || raw_payload FROM raw_events
    UNION ALL SELECT 'raw_markets', [run_id, market_id],
        event_id || source_endpoint || ingested_at || raw_payload FROM raw_markets
    UNION ALL SELECT 'fetch_errors', [run_id, entity_type, entity_id],
        endpoint || error_type || retry_count || attempted_at FROM fetch_errors
    UNION ALL SELECT 'silver_series', [series_id], '' FROM silver_series
    UNION ALL SELECT 'silver_events', [event_id], '' FROM silver_events
    UNION ALL SELECT 'silver_event_series', [event_id, series_id], '' || is_primary
        FROM silver_event_series
    UNION ALL SELECT 'silver_markets', [condition_id], market_id || event_id FROM silver_markets
), names AS (
    SELECT unnest(['etl_runs', 'raw_series', 'raw_events', 'raw_markets', 'fetch_errors',
        'silver_series', 'silver_events', 'silver_event_series', 'silver_markets']) AS table_name
)
SELECT table_name, count(copy) AS row_count, count(*) FILTER (copy = 2) AS repeated_keys,
    count(*) FILTER (copy > 1) AS surplus_rows,
    count(copy) FILTER (required IS NULL OR list_count(key) < len(key)) AS incomplete_rows
FROM names
LEFT JOIN (SELECT *, row_number() OVER (PARTITION BY table_name, key) AS copy FROM stored)
    USING (table_name)
GROUP BY table_name
