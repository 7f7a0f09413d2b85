-- Each run's share of dead-lettered events.
SELECT run_id,
    count(DISTINCT entity_id) FILTER (entity_type = 'event') AS attempted_events,
    count(*) FILTER (failed AND entity_type = 'event') AS failed_events,
    count(*) FILTER (failed AND entity_type = 'market') AS failed_markets,
    failed_events::DOUBLE / nullif(attempted_events, 0) AS failure_share,
    failed_events * 10 > attempted_events AS alert
FROM (
    SELECT run_id, entity_type, entity_id, true AS failed FROM fetch_errors
    UNION ALL SELECT run_id, 'event', event_id, false FROM raw_events
)
GROUP BY run_id
