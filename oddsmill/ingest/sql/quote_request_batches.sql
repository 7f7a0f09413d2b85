-- Each chunk's nested markets in groups of 50, in the order of their first sighting.
-- uses: delivered_children
WITH markets AS (
    SELECT run_id, chunk_no, child_id,
        row_number() OVER (PARTITION BY run_id, chunk_no ORDER BY min(fetch_order)) - 1 AS place
    FROM delivered_children WHERE kind = 'market' GROUP BY 1, 2, 3
)
SELECT run_id, chunk_no, place // 50 AS batch_no, list(child_id ORDER BY place) AS market_ids,
    count(*)::INT AS request_limit
FROM markets GROUP BY 1, 2, 3
