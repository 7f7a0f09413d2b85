-- Stored dead letters overlaid with the new ones.
-- uses: new_dead_letters
SELECT run_id, entity_type, entity_id,
    coalesce(s.endpoint, n.endpoint) AS endpoint,
    coalesce(n.error_type, s.error_type) AS error_type,
    coalesce(n.retry_count, s.retry_count) AS retry_count,
    coalesce(n.first_failure, n.error_type) AS root_cause
FROM fetch_errors AS s FULL JOIN new_dead_letters AS n USING (run_id, entity_type, entity_id)
