-- Each run's readable and rejected rows.
-- uses: silver_rejects
SELECT d.run_id, any_value(status) AS status,
    count(*) FILTER (bad_columns IS NULL AND table_name = 'raw_series') AS series_rows,
    count(*) FILTER (bad_columns IS NULL AND table_name = 'raw_events') AS event_rows,
    count(*) FILTER (bad_columns IS NULL AND table_name = 'raw_markets') AS market_rows,
    count(bad_columns) AS rejected_rows,
    series_rows > 0 AND event_rows > 0 AND market_rows > 0 AS passed
FROM bronze_documents AS d
LEFT JOIN silver_rejects USING (table_name, row_id)
LEFT JOIN etl_runs ON etl_runs.run_id = d.run_id
GROUP BY d.run_id
