-- The entities that are still due, in groups of 50.
-- uses: loaded_entities
WITH latest AS (
    SELECT * FROM fetch_errors WHERE entity_type IN ('event', 'market')
    QUALIFY row_number() OVER (PARTITION BY entity_type, entity_id ORDER BY run_id DESC) = 1
), due AS (
    SELECT *,
        (row_number() OVER (PARTITION BY entity_type ORDER BY entity_id) - 1) // 50 AS batch_no
    FROM latest AS f
    WHERE error_type <> '404' AND NOT EXISTS (
        SELECT 1 FROM loaded_entities
        WHERE entity_type = f.entity_type AND entity_id = f.entity_id AND run_id > f.run_id
    )
)
SELECT entity_type, batch_no, '/' || entity_type || 's' AS endpoint,
    list(entity_id ORDER BY entity_id) AS entity_ids, count(*)::INT AS request_limit
FROM due GROUP BY entity_type, batch_no
