-- Where each wanted event turns up.
-- uses: event_id_list_scan
WITH wanted AS (
    SELECT event_id, count(*) AS times_listed
    FROM event_id_list_scan WHERE event_id <> '' GROUP BY 1
), traced AS (
    SELECT *,
        (SELECT count(*) FROM raw_events WHERE event_id = w.event_id) AS bronze_runs,
        (SELECT max(run_id) FROM raw_events WHERE event_id = w.event_id) AS last_bronze_run,
        (SELECT count(*) FROM fetch_errors WHERE entity_type = 'event' AND entity_id = w.event_id)
            AS error_runs,
        EXISTS (SELECT 1 FROM silver_events WHERE event_id = w.event_id) AS in_silver
    FROM wanted AS w
)
SELECT *, CASE
    WHEN bronze_runs > 0 THEN 'fetched' WHEN error_runs > 0 THEN 'failing'
    WHEN in_silver THEN 'silver_only' ELSE 'unseen'
END AS coverage
FROM traced
