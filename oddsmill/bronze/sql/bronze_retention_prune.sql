-- What keeping the newest seven days does to each run.
-- uses: dated_rows
WITH judged AS (
    SELECT table_name, run_id,
        max(ingest_date) OVER () - ingest_date < 7 AS kept,
        max(ingest_date) OVER () - max(ingest_date) OVER (PARTITION BY table_name, entity_id) >= 7
            AS lost
    FROM dated_rows
)
SELECT table_name, run_id, count(*) FILTER (kept) AS kept_rows,
    count(*) FILTER (NOT kept) AS pruned_rows, count(*) FILTER (lost) AS entities_lost
FROM judged GROUP BY 1, 2
