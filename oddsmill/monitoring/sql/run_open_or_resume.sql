-- The newest running run, or else a new one.
SELECT * FROM (
    SELECT run_id, 'resume' AS action, started_at, count(*) OVER () - 1 AS other_running
    FROM etl_runs WHERE status = 'running'
    UNION ALL SELECT '2026-03-17T06:00:00Z', 'open', TIMESTAMPTZ '2026-03-17 06:00:00+00', 0
)
ORDER BY action DESC, started_at DESC, run_id DESC LIMIT 1
