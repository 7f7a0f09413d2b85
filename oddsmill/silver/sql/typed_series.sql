-- The readable series payloads.
-- uses: series_payloads
SELECT * EXCLUDE (entity_id, readable) FROM series_payloads WHERE readable
