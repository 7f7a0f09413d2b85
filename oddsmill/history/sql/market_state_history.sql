-- Stretches of snapshots with the same flags.
-- uses: market_snapshots
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY market_id ORDER BY run_id) - row_number() OVER (
        PARTITION BY market_id, active, closed, accepting_orders ORDER BY run_id
    ) AS island
    FROM market_snapshots
)
SELECT market_id, (row_number() OVER periods)::INT AS version, active, closed, accepting_orders,
    min(run_id) AS from_run, lead(min(run_id)) OVER periods AS to_run, count(*) AS snapshots
FROM numbered GROUP BY market_id, active, closed, accepting_orders, island
WINDOW periods AS (PARTITION BY market_id ORDER BY min(run_id))
