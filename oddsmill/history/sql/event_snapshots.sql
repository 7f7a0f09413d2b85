-- Readable event rows, under the id that bronze filed them under.
-- uses: event_payloads
SELECT * REPLACE (entity_id AS event_id) FROM event_payloads WHERE readable
