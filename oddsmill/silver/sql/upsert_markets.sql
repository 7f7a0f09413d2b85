-- Each condition id's first version, with the refreshed columns of its last.
-- uses: market_payloads
WITH versions AS (
    SELECT * EXCLUDE (row_id, run_id, entity_id, readable), [run_id, entity_id] AS place
    FROM market_payloads WHERE readable
    UNION ALL BY NAME SELECT * EXCLUDE (ingested_at), [] AS place FROM silver_markets
)
SELECT oldest.* EXCLUDE (place) REPLACE (
    newest.volume AS volume, newest.volume24hr AS volume24hr, newest.liquidity AS liquidity,
    newest.active AS active, newest.closed AS closed, newest.accepting_orders AS accepting_orders,
    newest.last_trade_price AS last_trade_price, newest.best_bid AS best_bid,
    newest.best_ask AS best_ask, newest.updated_at AS updated_at
)
FROM (SELECT DISTINCT ON (condition_id) * FROM versions ORDER BY place) AS oldest
JOIN (SELECT DISTINCT ON (condition_id) * FROM versions ORDER BY place DESC) AS newest
    ON oldest.condition_id = newest.condition_id
