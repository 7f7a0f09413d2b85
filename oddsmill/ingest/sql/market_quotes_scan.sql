-- The figures of each delivered quote.
-- uses: delivered_documents
SELECT response_id, position, run_id, chunk_no, id AS market_id,
    coalesce(list_contains(requested_ids, id), false) AS was_requested,
    TRY_CAST(document ->> '$.volume24hr' AS DECIMAL(20, 6)) AS volume24hr,
    TRY_CAST(document ->> '$.volumeNum' AS DECIMAL(20, 6)) AS volume_num,
    TRY_CAST(document ->> '$.liquidityNum' AS DECIMAL(20, 6)) AS liquidity_num
FROM delivered_documents WHERE endpoint = '/markets'
