-- Each event's first version, with the refreshed columns of its last.
-- uses: event_payloads
WITH versions AS (
    SELECT * EXCLUDE (row_id, run_id, entity_id, readable), [run_id, entity_id] AS place
    FROM event_payloads WHERE readable
    UNION ALL BY NAME SELECT * EXCLUDE (ingested_at), [] AS place FROM silver_events
)
SELECT oldest.* EXCLUDE (place) REPLACE (
    newest.title AS title, newest.active AS active, newest.closed AS closed,
    newest.volume AS volume, newest.updated_at AS updated_at
)
FROM (SELECT DISTINCT ON (event_id) * FROM versions ORDER BY place) AS oldest
JOIN (SELECT DISTINCT ON (event_id) * FROM versions ORDER BY place DESC) AS newest
    ON oldest.event_id = newest.event_id
