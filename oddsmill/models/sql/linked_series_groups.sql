-- Series grouped by the smallest series that they can reach through shared events.
WITH RECURSIVE ties AS (
    SELECT DISTINCT a.series_id AS one, b.series_id AS other
    FROM silver_event_series AS a JOIN silver_event_series AS b USING (event_id)
), reach (series_id, reached) AS (
    SELECT series_id, series_id
    FROM (SELECT series_id FROM silver_series UNION SELECT series_id FROM silver_event_series)
    UNION
    SELECT series_id, other FROM reach JOIN ties ON one = reached
), members AS (
    SELECT series_id, min(reached) AS group_id FROM reach GROUP BY 1
), sizes AS (
    SELECT group_id, count(DISTINCT series_id) AS group_size,
        count(DISTINCT event_id) AS group_events
    FROM members LEFT JOIN silver_event_series USING (series_id) GROUP BY 1
)
SELECT series_id, group_id, group_size, group_events FROM members JOIN sizes USING (group_id)
