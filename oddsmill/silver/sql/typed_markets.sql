-- The readable market payloads.
-- uses: market_payloads
SELECT * EXCLUDE (entity_id, readable) FROM market_payloads WHERE readable
