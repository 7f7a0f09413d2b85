-- Every event's concentration and leading market.
SELECT event_id, count(condition_id) AS market_count,
    coalesce(sum(volume24hr), 0)::DECIMAL(30, 6) AS total_volume24hr,
    coalesce(max(volume24hr), 0)::DECIMAL(20, 6) AS max_volume24hr,
    CASE WHEN total_volume24hr = 0 THEN 0
        ELSE round((max_volume24hr * 10000)::DOUBLE / total_volume24hr::DOUBLE) / 100
    END::DECIMAL(30, 2) AS concentration_pct,
    first(condition_id ORDER BY volume24hr DESC, condition_id) FILTER (volume24hr IS NOT NULL)
        AS top_condition_id
FROM silver_events LEFT JOIN silver_markets USING (event_id)
GROUP BY event_id
