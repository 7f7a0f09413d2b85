-- Every event with totals over its markets.
-- uses: primary_links
SELECT event_id, e.title AS event_title, s.title AS series_title,
    coalesce(e.game_start_time, e.end_date) AS event_time,
    count(m.condition_id) AS market_count,
    count(*) FILTER (m.active AND NOT m.closed) AS active_market_count,
    count(*) FILTER (m.accepting_orders) AS accepting_orders_count,
    coalesce(sum(m.volume24hr), 0)::DECIMAL(30, 6) AS total_volume24hr,
    coalesce(sum(m.volume), 0)::DECIMAL(30, 6) AS total_volume,
    coalesce(avg(m.liquidity)::DOUBLE, 0) AS avg_liquidity,
    coalesce(max(m.volume24hr), 0)::DECIMAL(20, 6) AS max_volume24hr,
    coalesce(max(m.liquidity), 0)::DECIMAL(20, 6) AS max_liquidity
FROM silver_events AS e
LEFT JOIN silver_markets AS m USING (event_id)
LEFT JOIN primary_links USING (event_id)
LEFT JOIN silver_series AS s USING (series_id)
GROUP BY 1, 2, 3, 4
