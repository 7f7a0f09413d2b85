-- Totals by primary series and week, by series, and overall.
-- uses: primary_links
WITH placed AS (
    SELECT event_id, series_id,
        date_trunc('week', make_timestamp(epoch_us(coalesce(game_start_time, end_date))))::DATE
            AS week
    FROM silver_events LEFT JOIN primary_links USING (event_id)
)
SELECT CASE grouping(series_id, week) WHEN 0 THEN 'series_week' WHEN 1 THEN 'series' ELSE 'total'
    END AS level,
    series_id, week, count(DISTINCT event_id) AS event_count, count(condition_id) AS market_count,
    coalesce(sum(volume24hr), 0)::DECIMAL(30, 6) AS total_volume24hr,
    coalesce(sum(volume), 0)::DECIMAL(30, 6) AS total_volume
FROM placed LEFT JOIN silver_markets USING (event_id)
GROUP BY ROLLUP (series_id, week)
