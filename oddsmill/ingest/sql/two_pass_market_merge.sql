-- Each chunk's last nested market, with the figures of its last quote.
-- uses: delivered_documents, delivered_children
WITH listed AS (
    SELECT * FROM delivered_children WHERE kind = 'market'
    QUALIFY row_number() OVER (
        PARTITION BY run_id, chunk_no, child_id ORDER BY fetch_order DESC
    ) = 1
), quotes AS (
    SELECT run_id, chunk_no, id AS child_id,
        list_transform(
            json_extract(document, ['$.volume24hr', '$.volumeNum', '$.liquidityNum']),
            lambda figure: CASE
                WHEN figure::VARCHAR NOT IN ('null', '""', 'false', '0', '0.0', '-0.0')
                THEN figure ->> '$' END
        ) AS figures
    FROM delivered_documents WHERE endpoint = '/markets'
    QUALIFY row_number() OVER (
        PARTITION BY run_id, chunk_no, id ORDER BY response_id DESC, position DESC
    ) = 1
), merged AS (
    SELECT run_id, chunk_no, child_id, event_id, child, figures IS NOT NULL AS quoted,
        CASE WHEN quoted THEN figures[1] ELSE child ->> '$.volume24hr' END AS daily,
        coalesce(figures[2], child ->> '$.volumeNum',
            CASE WHEN quoted AND NOT json_exists(child, '$.volumeNum') THEN '0' END) AS traded,
        coalesce(figures[3], child ->> '$.liquidityNum',
            CASE WHEN quoted AND NOT json_exists(child, '$.liquidityNum') THEN '0' END) AS depth
    FROM listed LEFT JOIN quotes USING (run_id, chunk_no, child_id)
)
SELECT run_id, chunk_no, child_id AS market_id, event_id, quoted,
    TRY_CAST(coalesce(nullif(daily, ''), '0') AS DECIMAL(20, 6)) AS volume24hr,
    TRY_CAST(coalesce(nullif(traded, ''), nullif(child ->> '$.volume', ''), '0') AS DECIMAL(20, 6))
        AS volume,
    TRY_CAST(coalesce(nullif(depth, ''), nullif(child ->> '$.liquidity', ''), '0')
        AS DECIMAL(20, 6)) AS liquidity
FROM merged
