-- Snapshots older than one of an earlier run.
-- uses: market_snapshots
SELECT s.run_id, market_id, s.updated_at,
    max(o.updated_at) FILTER (o.run_id < s.run_id) AS newest_before,
    (epoch_us(newest_before) - epoch_us(s.updated_at)) // 1000000 AS seconds_behind,
    max(o.run_id) = s.run_id AS is_latest
FROM market_snapshots AS s JOIN market_snapshots AS o USING (market_id)
GROUP BY 1, 2, 3 HAVING s.updated_at < newest_before
