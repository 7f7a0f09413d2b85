-- Every bronze row, with its payload as JSON if that is an object.
SELECT table_name, row_id, run_id, entity_id,
    CASE WHEN json_type(TRY_CAST(raw_payload AS JSON)) = 'OBJECT'
        THEN TRY_CAST(raw_payload AS JSON) END AS document
FROM (
    SELECT 'raw_series' AS table_name, row_id, run_id, series_id AS entity_id, raw_payload
    FROM raw_series
    UNION ALL SELECT 'raw_events', row_id, run_id, event_id, raw_payload FROM raw_events
    UNION ALL SELECT 'raw_markets', row_id, run_id, market_id, raw_payload FROM raw_markets
)
