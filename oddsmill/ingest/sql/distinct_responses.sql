-- Each response once, with its body as JSON if it is a delivery.
SELECT *,
    CASE WHEN http_status = 200 AND transport_error IS NULL
        AND json_type(TRY_CAST(body AS JSON)) = 'ARRAY' THEN TRY_CAST(body AS JSON)
    END AS delivery
FROM api_responses
QUALIFY row_number() OVER (PARTITION BY response_id) = 1
