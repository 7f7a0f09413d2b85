-- Keys that a run writes more than once.
-- uses: market_payloads, listed_series
SELECT run_id, 'markets' AS table_name, condition_id AS key_1, '' AS key_2,
    count(*) AS occurrences, list(DISTINCT entity_id ORDER BY entity_id) AS source_ids
FROM market_payloads WHERE readable GROUP BY run_id, condition_id HAVING count(*) > 1
UNION ALL
SELECT run_id, 'event_series', event_id, series_id,
    count(*), list(DISTINCT entity_id ORDER BY entity_id)
FROM listed_series GROUP BY run_id, event_id, series_id HAVING count(*) > 1
