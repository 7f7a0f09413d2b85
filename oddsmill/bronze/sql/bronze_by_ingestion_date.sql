-- What each day holds.
-- uses: dated_rows
SELECT table_name, ingest_date, count(*) AS row_count, count(DISTINCT run_id) AS run_count,
    min(run_id) AS first_run, max(run_id) AS last_run,
    sum(strlen(raw_payload))::BIGINT AS payload_bytes
FROM dated_rows GROUP BY 1, 2
