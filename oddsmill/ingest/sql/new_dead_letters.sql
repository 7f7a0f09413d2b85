-- The last error and the first failure of each entity that the responses leave without data.
-- uses: distinct_responses, failed_request_fanout, events_not_returned
WITH failed AS (
    SELECT f.run_id, entity_type, entity_id,
        first(f.endpoint ORDER BY chunk_no, response_id, position) AS endpoint,
        first(error_type ORDER BY chunk_no, response_id, position) AS first_failure,
        last(error_type ORDER BY chunk_no, response_id, position) AS error_type,
        last(retry_count ORDER BY chunk_no, response_id, position) AS retry_count
    FROM failed_request_fanout AS f JOIN distinct_responses USING (response_id)
    GROUP BY 1, 2, 3
), missing AS (
    SELECT run_id, 'event' AS entity_type, event_id AS entity_id, true AS is_missing
    FROM events_not_returned
)
SELECT run_id, entity_type, entity_id, coalesce(failed.endpoint, '/events') AS endpoint,
    CASE WHEN is_missing THEN 'not_returned' ELSE failed.error_type END AS error_type,
    CASE WHEN is_missing THEN 0 ELSE failed.retry_count END AS retry_count,
    first_failure
FROM failed FULL JOIN missing USING (run_id, entity_type, entity_id)
