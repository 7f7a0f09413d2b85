-- How each run's requests ended.
-- uses: distinct_responses
WITH marked AS (
    SELECT *, row_number() OVER (
        PARTITION BY run_id, endpoint, chunk_no, batch_no ORDER BY attempt DESC, response_id DESC
    ) = 1 AS is_last
    FROM distinct_responses
)
SELECT run_id, endpoint, count(*) FILTER (is_last) AS requests, count(*) AS attempts,
    count(*) FILTER (http_status = 429) AS rate_limited,
    count(*) FILTER (is_last AND attempt > 0) AS retried,
    count(*) FILTER (is_last AND attempt > 0 AND delivery IS NOT NULL) AS saved_by_retry,
    count(*) FILTER (is_last AND delivery IS NULL) AS undelivered
FROM marked GROUP BY 1, 2
