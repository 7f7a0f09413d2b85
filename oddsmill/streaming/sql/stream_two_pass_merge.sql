-- The stream ends with the rows of the batch merge.
-- uses: two_pass_market_merge
SELECT * FROM two_pass_market_merge
