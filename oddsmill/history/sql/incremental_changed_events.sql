-- Event snapshots that are newer than the last completed run before theirs.
-- uses: event_snapshots
WITH marked AS (
    SELECT run_id, event_id, updated_at,
        (SELECT max(started_at) FROM etl_runs WHERE status = 'completed' AND run_id < s.run_id)
            AS high_water_mark
    FROM event_snapshots AS s
)
SELECT *, CASE
    WHEN high_water_mark IS NULL THEN 'no_mark' WHEN updated_at IS NULL THEN 'undated'
    WHEN updated_at > high_water_mark THEN 'changed'
END AS reason
FROM marked WHERE reason IS NOT NULL
