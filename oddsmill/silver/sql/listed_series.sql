-- Each series document in a readable event payload.
-- uses: event_payloads
SELECT e.row_id, e.run_id, e.entity_id, e.event_id, child ->> '$.id' AS series_id, position
FROM event_payloads AS e JOIN raw_events USING (row_id),
    unnest(json_extract(TRY_CAST(raw_payload AS JSON), '$.series[*]'))
        WITH ORDINALITY AS children (child, position)
WHERE readable AND (child ->> '$.id') IS NOT NULL
