-- The readable event payloads.
-- uses: event_payloads
SELECT * EXCLUDE (entity_id, readable) FROM event_payloads WHERE readable
