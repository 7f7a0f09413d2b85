-- Each run's duration, failure rates and change in markets.
SELECT run_id, status, started_at,
    (epoch_us(completed_at) - epoch_us(started_at)) / 1e6 AS duration_seconds,
    events_fetched::BIGINT AS events_fetched, markets_fetched::BIGINT AS markets_fetched,
    events_failed::DOUBLE / nullif(events_fetched::BIGINT + events_failed, 0) AS event_failure_rate,
    markets_failed::DOUBLE / nullif(markets_fetched, 0) AS market_failure_rate,
    markets_fetched::BIGINT - (
        SELECT markets_fetched FROM etl_runs AS p
        WHERE p.status = 'completed' AND r.status = 'completed'
            AND (p.started_at, p.run_id) < (r.started_at, r.run_id)
        ORDER BY started_at DESC, run_id DESC LIMIT 1
    ) AS markets_change
FROM etl_runs AS r
