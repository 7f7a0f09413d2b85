-- The summed bids and asks of mutually exclusive markets.
-- uses: market_snapshots, event_snapshots
SELECT r.run_id, r.event_id, count(p.row_id) AS priced_markets,
    count(*) - count(p.row_id) AS other_markets,
    sum(p.best_bid)::DECIMAL(20, 6) AS bid_sum, sum(p.best_ask)::DECIMAL(20, 6) AS ask_sum,
    CASE
        WHEN other_markets > 0 THEN 'incomplete' WHEN bid_sum > 1 THEN 'bids_above_one'
        WHEN ask_sum < 1 THEN 'asks_below_one' ELSE 'consistent'
    END AS verdict
FROM raw_markets AS r
JOIN event_snapshots AS e ON e.run_id = r.run_id AND e.event_id = r.event_id AND e.neg_risk
LEFT JOIN market_snapshots AS p
    ON p.row_id = r.row_id AND NOT p.closed AND p.best_bid > 0 AND p.best_ask > 0
GROUP BY 1, 2 HAVING priced_markets >= 2
