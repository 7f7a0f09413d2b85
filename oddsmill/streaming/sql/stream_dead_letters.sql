-- The dead letters of the landed responses alone.
-- uses: new_dead_letters
SELECT run_id, entity_type, entity_id, error_type, retry_count, first_failure AS root_cause
FROM new_dead_letters
