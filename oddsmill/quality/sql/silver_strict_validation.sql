-- The first strict check that each run fails.
-- uses: silver_rejects, listed_series, silver_key_conflicts
WITH offences (run_id, step, name) AS (
    SELECT run_id, 1, 'series_unreadable' FROM silver_rejects WHERE table_name = 'raw_series'
    UNION ALL SELECT run_id, 2, 'events_unreadable'
        FROM silver_rejects WHERE table_name = 'raw_events'
    UNION ALL SELECT run_id, 3, 'links_repeated'
        FROM listed_series GROUP BY run_id, row_id HAVING count(*) > count(DISTINCT series_id)
    UNION ALL SELECT run_id, 4, 'markets_unreadable'
        FROM silver_rejects WHERE table_name = 'raw_markets'
    UNION ALL SELECT run_id, 5, 'markets_repeated'
        FROM silver_key_conflicts WHERE table_name = 'markets'
)
SELECT run_id, count(n) = 0 AS accepted, arg_min(name, step) AS failed_check,
    coalesce(arg_min(n, step), 0) AS offenders, coalesce(sum(n), 0)::BIGINT AS all_offenders
FROM (SELECT DISTINCT run_id FROM bronze_documents)
LEFT JOIN (SELECT run_id, step, name, count(*) AS n FROM offences GROUP BY 1, 2, 3) USING (run_id)
GROUP BY run_id
