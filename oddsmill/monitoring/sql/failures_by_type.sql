-- Dead letters by kind, and what became of their entities.
-- uses: loaded_entities
WITH clean AS (
    SELECT * FROM loaded_entities ANTI JOIN fetch_errors USING (run_id, entity_type, entity_id)
), fates AS (
    SELECT *,
        EXISTS (SELECT 1 FROM loaded_entities
            WHERE entity_type = f.entity_type AND entity_id = f.entity_id AND run_id = f.run_id
        ) AS loaded,
        EXISTS (SELECT 1 FROM clean
            WHERE entity_type = f.entity_type AND entity_id = f.entity_id AND run_id > f.run_id
        ) AS recovered
    FROM fetch_errors AS f
)
SELECT run_id, entity_type, error_type, count(*) AS failures,
    sum(retry_count)::BIGINT AS total_retries, max(retry_count) AS max_retries,
    count(*) FILTER (loaded) AS loaded_anyway, count(*) FILTER (recovered) AS recovered_later
FROM fates GROUP BY 1, 2, 3
