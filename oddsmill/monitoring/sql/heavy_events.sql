-- Events with at least a hundredth of the market rows.
SELECT event_id, count(*) AS estimated_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM raw_markets GROUP BY event_id QUALIFY estimated_rows * 100 >= total_rows
