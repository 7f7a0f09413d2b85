-- Each event's totals over the latest snapshots of its markets.
-- uses: latest_market_snapshots
SELECT event_id, count(*) AS market_count,
    count(*) FILTER (active AND NOT closed) AS active_market_count,
    count(*) FILTER (accepting_orders) AS accepting_orders_count,
    sum(volume24hr)::DECIMAL(30, 6) AS total_volume24hr,
    sum(volume)::DECIMAL(30, 6) AS total_volume,
    max(volume24hr) AS max_volume24hr, max(run_id) AS last_run
FROM latest_market_snapshots GROUP BY 1
