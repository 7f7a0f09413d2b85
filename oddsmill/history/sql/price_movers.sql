-- Each run's 25 greatest price changes among open markets.
-- uses: market_snapshots
WITH trading AS (SELECT * FROM market_snapshots WHERE NOT closed AND last_trade_price > 0)
SELECT s.run_id,
    (row_number() OVER (
        PARTITION BY s.run_id
        ORDER BY abs(s.last_trade_price - p.last_trade_price) DESC, s.market_id
    ))::INT AS rank,
    s.market_id, s.event_id, p.run_id AS previous_run, p.last_trade_price AS previous_price,
    s.last_trade_price AS price,
    (s.last_trade_price - p.last_trade_price)::DECIMAL(10, 6) AS price_change
FROM trading AS s ASOF JOIN trading AS p ON s.market_id = p.market_id AND s.run_id > p.run_id
WHERE s.last_trade_price <> p.last_trade_price
QUALIFY rank <= 25
