-- The stream ends with the rows of the batch upsert.
-- uses: upsert_markets
SELECT * FROM upsert_markets
