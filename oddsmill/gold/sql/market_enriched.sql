-- Every market with its event and primary series.
-- uses: primary_links
SELECT m.condition_id, m.market_id, event_id, m.question AS market_question,
    e.title AS event_title, s.title AS series_title,
    coalesce(m.game_start_time, e.game_start_time, e.end_date) AS event_time,
    m.active, m.closed, m.accepting_orders, m.volume24hr, m.volume AS total_volume, m.liquidity,
    m.last_trade_price, m.best_bid, m.best_ask, m.outcomes, m.outcome_prices,
    e.neg_risk, e.series_slug
FROM silver_markets AS m
JOIN silver_events AS e USING (event_id)
LEFT JOIN primary_links USING (event_id)
LEFT JOIN silver_series AS s USING (series_id)
