-- The markets and series nested in stored events.
SELECT run_id, event_id, child_type, position::INT AS position, child ->> '$.id' AS child_id,
    if(child_type = 'market', child ->> '$.question', child ->> '$.title') AS label,
    child_type = 'series' AND position = 1 AS is_primary
FROM raw_events,
    (VALUES ('market'), ('series')) AS kinds (child_type),
    unnest(CASE child_type
        WHEN 'market' THEN json_extract(TRY_CAST(raw_payload AS JSON), '$.markets[*]')
        ELSE json_extract(TRY_CAST(raw_payload AS JSON), '$.series[*]')
    END) WITH ORDINALITY AS children (child, position)
WHERE (child ->> '$.id') IS NOT NULL
