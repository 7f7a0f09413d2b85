-- Each market's last snapshot that was ingested by its kickoff.
-- uses: latest_market_snapshots, event_snapshots
WITH kickoffs AS (
    SELECT m.market_id, event_id,
        coalesce(m.game_start_time, e.game_start_time, e.end_date) AS kickoff
    FROM latest_market_snapshots AS m LEFT JOIN event_snapshots AS e USING (event_id)
    QUALIFY row_number() OVER (PARTITION BY m.market_id ORDER BY e.run_id DESC) = 1
)
SELECT k.*, s.run_id, s.ingested_at, s.last_trade_price, s.best_bid, s.best_ask, s.volume
FROM kickoffs AS k
LEFT JOIN market_snapshots AS s ON s.market_id = k.market_id AND s.ingested_at <= k.kickoff
QUALIFY row_number() OVER (PARTITION BY k.market_id ORDER BY s.ingested_at DESC, s.run_id DESC) = 1
