-- Markets whose rows name more than one event.
WITH named AS (
    SELECT *,
        coalesce(nullif(TRY_CAST(raw_payload AS JSON) ->> '$._event_id', ''), event_id) AS last
    FROM raw_markets
)
SELECT market_id, list_sort(list_distinct(list(event_id) || list(last))) AS event_ids,
    count(*) AS run_count, count(*) FILTER (event_id <> last) AS split_runs,
    min(run_id) FILTER (event_id <> last) AS first_split_run
FROM named GROUP BY market_id HAVING len(event_ids) > 1
