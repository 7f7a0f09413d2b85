-- What bronze holds, in the terms that dead letters use.
SELECT run_id, 'event' AS entity_type, event_id AS entity_id FROM raw_events
UNION SELECT run_id, 'market', market_id FROM raw_markets
