-- The outcome of each attempt.
-- uses: distinct_responses
SELECT response_id, run_id, endpoint, attempt,
    CASE
        WHEN transport_error IN ('timeout', 'network') THEN transport_error
        WHEN transport_error IS NOT NULL OR http_status IS NULL THEN 'unknown'
        WHEN http_status = 200
            AND (body IS NULL OR regexp_full_match(body, '\s*') OR json_valid(body)) THEN 'ok'
        WHEN http_status = 200 THEN 'unknown'
        WHEN http_status >= 500 THEN '5xx'
        ELSE http_status::VARCHAR
    END AS outcome,
    NOT (outcome IN ('429', '5xx', 'timeout', 'network') AND attempt < 3) AS is_final,
    CASE WHEN NOT is_final OR outcome = 'ok' THEN NULL WHEN outcome = '404' THEN 0 ELSE attempt
    END AS retry_count
FROM distinct_responses
