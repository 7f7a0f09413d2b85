-- Stored events, and the first delivered document of each event that a run lacks.
-- uses: delivered_documents
WITH candidates AS (
    SELECT run_id, event_id, 'stored' AS origin, NULL AS response_id, source_endpoint,
        TRY_CAST(raw_payload AS JSON) AS document, NULL AS fetch_order
    FROM raw_events
    UNION ALL
    SELECT run_id, id, 'landed', response_id, endpoint, document, [chunk_no, response_id, position]
    FROM delivered_documents WHERE endpoint = '/events'
)
SELECT run_id, event_id, origin, response_id, source_endpoint,
    document ->> '$.title' AS title, document ->> '$.updatedAt' AS updated_text
FROM candidates
QUALIFY row_number() OVER (PARTITION BY run_id, event_id ORDER BY fetch_order NULLS FIRST) = 1
