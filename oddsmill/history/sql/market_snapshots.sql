-- Readable market rows, under the ids that bronze filed them under.
-- uses: typed_markets
SELECT t.* REPLACE (r.market_id AS market_id, r.event_id AS event_id), r.ingested_at
FROM typed_markets AS t JOIN raw_markets AS r ON r.row_id = t.row_id
