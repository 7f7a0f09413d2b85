-- Stored series, and the first nested document of each series that a run lacks.
-- uses: delivered_children
WITH candidates AS (
    SELECT run_id, series_id, 'stored' AS origin, NULL AS response_id, source_endpoint,
        TRY_CAST(raw_payload AS JSON) AS document, NULL AS fetch_order
    FROM raw_series
    UNION ALL
    SELECT run_id, child_id, 'landed', response_id, '/events', child, fetch_order
    FROM delivered_children WHERE kind = 'series'
)
SELECT run_id, series_id, origin, response_id, source_endpoint, document ->> '$.title' AS title,
    CASE WHEN json_type(document) = 'OBJECT'
        THEN TRY_CAST(coalesce(nullif(document ->> '$.volume', ''), '0') AS DECIMAL(20, 6))
    END AS volume
FROM candidates
QUALIFY row_number() OVER (PARTITION BY run_id, series_id ORDER BY fetch_order NULLS FIRST) = 1
