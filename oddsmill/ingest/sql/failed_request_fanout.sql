-- One row per id of each request that failed for good.
-- uses: distinct_responses, response_classification
SELECT c.response_id, position::INT AS position, c.run_id,
    CASE c.endpoint WHEN '/events' THEN 'event' ELSE 'market' END AS entity_type,
    entity_id, c.endpoint, c.outcome AS error_type, c.retry_count
FROM response_classification AS c
JOIN distinct_responses AS r USING (response_id),
    unnest(r.requested_ids) WITH ORDINALITY AS ids (entity_id, position)
WHERE c.is_final AND c.outcome <> 'ok' AND c.endpoint IN ('/events', '/markets')
    AND entity_id IS NOT NULL
