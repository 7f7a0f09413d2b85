-- Each series' first version, with the refreshed columns of its last.
-- uses: series_payloads
WITH versions AS (
    SELECT * EXCLUDE (row_id, run_id, entity_id, readable), [run_id, entity_id] AS place
    FROM series_payloads WHERE readable
    UNION ALL BY NAME SELECT * EXCLUDE (ingested_at), [] AS place FROM silver_series
)
SELECT oldest.* EXCLUDE (place) REPLACE (
    newest.title AS title, newest.active AS active, newest.closed AS closed,
    newest.volume24hr AS volume24hr, newest.volume AS volume, newest.liquidity AS liquidity,
    newest.updated_at AS updated_at
)
FROM (SELECT DISTINCT ON (series_id) * FROM versions ORDER BY place) AS oldest
JOIN (SELECT DISTINCT ON (series_id) * FROM versions ORDER BY place DESC) AS newest
    ON oldest.series_id = newest.series_id
