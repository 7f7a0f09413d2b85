-- The 20 events with the most markets.
-- uses: event_summary
SELECT (row_number() OVER (ORDER BY market_count DESC, event_id))::INT AS rank,
    event_id, event_title, series_title, event_time, market_count, active_market_count,
    accepting_orders_count, total_volume24hr, total_volume
FROM event_summary QUALIFY rank <= 20
