-- Events with more than one primary link.
WITH doubled AS (
    SELECT event_id, list(series_id ORDER BY series_id) AS series_ids, count(*) AS primary_count
    FROM silver_event_series WHERE is_primary GROUP BY 1 HAVING count(*) > 1
)
SELECT event_id, series_ids, primary_count, count(condition_id) AS market_count,
    count(condition_id) * (primary_count - 1) AS extra_rows,
    (coalesce(sum(volume24hr), 0) * (primary_count - 1))::DECIMAL(30, 6) AS extra_volume24hr
FROM doubled LEFT JOIN silver_markets USING (event_id)
GROUP BY 1, 2, 3
