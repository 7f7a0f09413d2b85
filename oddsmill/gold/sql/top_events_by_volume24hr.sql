-- The 20 events with the greatest 24-hour volume.
-- uses: event_summary
SELECT (row_number() OVER (ORDER BY total_volume24hr DESC, event_id))::INT AS rank,
    event_id, event_title, series_title, event_time, total_volume24hr, total_volume, avg_liquidity,
    market_count, active_market_count, accepting_orders_count
FROM event_summary QUALIFY rank <= 20
