-- Each market's snapshot with the greatest run id.
-- uses: market_snapshots
SELECT * FROM market_snapshots
QUALIFY row_number() OVER (PARTITION BY market_id ORDER BY run_id DESC) = 1
