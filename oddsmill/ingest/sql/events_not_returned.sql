-- Requested event ids that no delivery of the run holds.
-- uses: distinct_responses, delivered_documents
SELECT run_id, event_id, count(DISTINCT (chunk_no, batch_no)) AS request_count,
    bool_or(delivery IS NOT NULL) AS silently_missing
FROM distinct_responses AS r, unnest(requested_ids) AS ids (event_id)
WHERE endpoint = '/events' AND event_id IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM delivered_documents AS d
    WHERE d.endpoint = '/events' AND d.run_id = r.run_id AND d.id = event_id
)
GROUP BY run_id, event_id
