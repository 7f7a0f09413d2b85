-- An outline of each delivered event.
-- uses: delivered_documents
SELECT response_id, position, run_id, chunk_no, id AS event_id,
    document ->> '$.title' AS title,
    coalesce(list_contains(requested_ids, id), false) AS was_requested,
    list_count(json_extract_string(document, '$.markets[*].id'))::INT AS market_count,
    list_count(json_extract_string(document, '$.series[*].id'))::INT AS series_count,
    coalesce('NULL' IN (json_type(document, '$.markets'), json_type(document, '$.series')), false)
        AS has_null_array
FROM delivered_documents WHERE endpoint = '/events'
