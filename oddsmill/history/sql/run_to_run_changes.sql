-- Each run's markets against those of the run before.
-- uses: market_snapshots
WITH runs AS (
    SELECT run_id, lag(run_id) OVER (ORDER BY run_id) AS previous_run
    FROM (SELECT DISTINCT run_id FROM market_snapshots)
), states AS (
    SELECT run_id, market_id, (volume, volume24hr, liquidity, active, closed, accepting_orders,
        last_trade_price, best_bid, best_ask) AS figures
    FROM market_snapshots
), carried AS (
    SELECT runs.run_id, market_id, figures FROM states JOIN runs ON states.run_id = previous_run
)
SELECT run_id, previous_run,
    count(*) FILTER (carried.market_id IS NULL) AS appeared,
    count(*) FILTER (states.market_id IS NULL) AS vanished,
    count(*) FILTER (states.figures <> carried.figures) AS changed,
    count(*) FILTER (states.figures = carried.figures) AS unchanged
FROM states FULL JOIN carried USING (run_id, market_id) JOIN runs USING (run_id)
GROUP BY 1, 2
