-- Each link as its last version has it.
-- uses: listed_series
SELECT event_id, series_id, arg_max(is_primary, place) AS is_primary
FROM (
    SELECT event_id, series_id, bool_or(position = 1) AS is_primary, [run_id, entity_id] AS place
    FROM listed_series GROUP BY event_id, series_id, run_id, entity_id
    UNION ALL SELECT event_id, series_id, is_primary, [] FROM silver_event_series
)
GROUP BY 1, 2
