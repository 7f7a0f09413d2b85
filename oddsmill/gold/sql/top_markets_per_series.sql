-- Each series' 25 tradable markets with the greatest 24-hour volume.
-- uses: primary_links
SELECT series_id,
    (row_number() OVER (league ORDER BY volume24hr DESC NULLS LAST, condition_id))::INT AS rank,
    condition_id, event_id, question, volume24hr,
    CASE WHEN best_bid > 0 AND best_ask > 0 THEN best_ask - best_bid END::DECIMAL(10, 6) AS spread,
    CASE WHEN sum(volume24hr) OVER league > 0
        THEN volume24hr::DOUBLE / (sum(volume24hr) OVER league)::DOUBLE END AS volume_share
FROM silver_markets JOIN primary_links USING (event_id)
WHERE active AND accepting_orders AND NOT closed
WINDOW league AS (PARTITION BY series_id)
QUALIFY rank <= 25
