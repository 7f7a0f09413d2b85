-- Stretches of at least two consecutive runs in which an entity failed.
WITH numbered AS (
    SELECT *, dense_rank() OVER (ORDER BY run_id)
        - row_number() OVER (PARTITION BY entity_type, entity_id ORDER BY run_id) AS island
    FROM fetch_errors
)
SELECT entity_type, entity_id, min(run_id) AS first_run, max(run_id) AS last_run,
    count(*) AS run_count, arg_max(error_type, run_id) AS last_error_type,
    max(run_id) = (SELECT max(run_id) FROM fetch_errors) AS ongoing
FROM numbered GROUP BY entity_type, entity_id, island HAVING count(*) >= 2
