-- The 20 traded events with the greatest share in one market.
-- uses: event_summary
WITH traded AS (
    SELECT event_id, event_title, series_title, event_time, market_count,
        total_volume24hr, max_volume24hr,
        (round((max_volume24hr * 10000)::DOUBLE / total_volume24hr::DOUBLE) / 100)::DECIMAL(30, 2)
            AS concentration_pct
    FROM event_summary WHERE total_volume24hr > 0
)
SELECT (row_number() OVER (ORDER BY concentration_pct DESC, event_id))::INT AS rank, *
FROM traded QUALIFY rank <= 20
