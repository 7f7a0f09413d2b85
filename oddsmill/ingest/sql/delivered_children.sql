-- The markets and series nested in delivered events.
-- uses: delivered_documents
SELECT run_id, chunk_no, response_id, id AS event_id, kind, child, child ->> '$.id' AS child_id,
    [chunk_no, response_id, position, child_position] AS fetch_order
FROM delivered_documents,
    (VALUES ('market'), ('series')) AS kinds (kind),
    unnest(CASE kind
        WHEN 'market' THEN json_extract(document, '$.markets[*]')
        ELSE json_extract(document, '$.series[*]')
    END) WITH ORDINALITY AS children (child, child_position)
WHERE endpoint = '/events' AND (child ->> '$.id') IS NOT NULL
