-- Each event's own volume against that of its markets.
SELECT e.event_id, e.neg_risk, e.volume AS reported_volume,
    coalesce(sum(m.volume), 0)::DECIMAL(30, 6) AS market_volume,
    (market_volume - e.volume)::DECIMAL(30, 6) AS difference,
    CASE WHEN e.volume > 0 THEN market_volume::DOUBLE / e.volume::DOUBLE END AS overcount_ratio
FROM silver_events AS e LEFT JOIN silver_markets AS m USING (event_id)
GROUP BY 1, 2, 3
