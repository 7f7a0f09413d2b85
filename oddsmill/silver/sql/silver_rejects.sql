-- The bronze rows that are not readable.
-- uses: payload_values
SELECT table_name, row_id, run_id, entity_id,
    CASE WHEN bool_and(is_object) THEN list(col ORDER BY col) ELSE ['raw_payload']
    END AS bad_columns
FROM payload_values WHERE bad GROUP BY 1, 2, 3, 4
