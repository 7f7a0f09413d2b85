-- The top-level fields of the payloads by JSON type.
-- uses: bronze_documents
SELECT table_name, field.key AS field_name,
    CASE
        WHEN field.type = 'VARCHAR' THEN 'string'
        WHEN field.type IN ('BOOLEAN', 'NULL', 'ARRAY', 'OBJECT') THEN lower(field.type)
        ELSE 'number'
    END AS json_type,
    count(*) AS documents, count(*) FILTER (field.value::VARCHAR = '""') AS blank_documents,
    min(run_id) AS first_run, max(run_id) AS last_run
FROM bronze_documents, json_each(document) AS field
GROUP BY 1, 2, 3
