-- Each event's 24-hour volume per run.
-- uses: market_snapshots
WITH totals AS (
    SELECT run_id, event_id, count(*) AS market_count,
        sum(volume24hr)::DECIMAL(30, 6) AS total_volume24hr, max(volume24hr) AS max_volume24hr,
        first(market_id ORDER BY volume24hr DESC, market_id) AS top_market_id
    FROM market_snapshots GROUP BY 1, 2
)
SELECT *,
    CASE WHEN total_volume24hr > 0
        THEN round((max_volume24hr * 10000)::DOUBLE / total_volume24hr::DOUBLE) / 100
    END::DECIMAL(30, 2) AS concentration_pct,
    (total_volume24hr - lag(total_volume24hr) OVER (PARTITION BY event_id ORDER BY run_id))
        ::DECIMAL(30, 6) AS volume24hr_change,
    rank() OVER (PARTITION BY run_id ORDER BY total_volume24hr DESC) AS volume_rank
FROM totals
