-- The ledger with the landed runs completed.
-- uses: bronze_load
SELECT run_id, 'completed' AS status,
    events_fetched, markets_fetched, series_fetched, events_failed, markets_failed,
    if(run_id IN (SELECT run_id FROM etl_runs), 'updated', 'added') AS change
FROM bronze_load
UNION ALL
SELECT run_id, status,
    events_fetched, markets_fetched, series_fetched, events_failed, markets_failed, 'none'
FROM etl_runs ANTI JOIN bronze_load USING (run_id)
