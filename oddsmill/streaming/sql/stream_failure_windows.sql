-- Attempts and failures per quarter hour and endpoint.
-- uses: distinct_responses
SELECT to_timestamp(floor(epoch(fetched_at) / 900) * 900) AS window_start, endpoint,
    count(*) AS attempts,
    count(*) FILTER (transport_error IS NOT NULL OR http_status IS DISTINCT FROM 200) AS failures,
    count(*) FILTER (http_status = 429) AS rate_limited, failures * 10 > attempts AS alert
FROM distinct_responses GROUP BY 1, 2
