-- The 25 markets with the greatest 24-hour volume.
-- uses: market_enriched
SELECT (row_number() OVER (ORDER BY volume24hr DESC NULLS LAST, condition_id))::INT AS rank,
    condition_id, market_question, event_title, series_title, event_time, volume24hr, total_volume,
    liquidity, last_trade_price, best_bid, best_ask, active, closed, accepting_orders
FROM market_enriched QUALIFY rank <= 25
