-- The elements of each delivery that are objects with an id.
-- uses: distinct_responses
SELECT run_id, endpoint, chunk_no, response_id, requested_ids, position::INT AS position,
    document, document ->> '$.id' AS id
FROM distinct_responses,
    unnest(json_extract(delivery, '$[*]')) WITH ORDINALITY AS elements (document, position)
WHERE (document ->> '$.id') IS NOT NULL
