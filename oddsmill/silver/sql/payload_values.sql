-- One row per bronze row and silver column, with the value in each type and whether it is bad.
-- uses: bronze_documents
WITH fields (tables, col, kind, field, fallback) AS (
    VALUES
    ('series', 'series_id', 'id', 'id', NULL),
    ('events', 'event_id', 'id', 'id', NULL),
    ('markets', 'market_id', 'id', 'id', NULL),
    ('markets', 'event_id', 'id', '_event_id', NULL),
    ('markets', 'condition_id', 'id', 'conditionId', 'id'),
    ('series events markets', 'slug', 'text', 'slug', NULL),
    ('series events', 'title', 'text', 'title', NULL),
    ('series', 'series_type', 'text', 'seriesType', NULL),
    ('series', 'recurrence', 'text', 'recurrence', NULL),
    ('events', 'ticker', 'text', 'ticker', NULL),
    ('events', 'description', 'text', 'description', NULL),
    ('events', 'series_slug', 'text', 'seriesSlug', NULL),
    ('markets', 'question', 'text', 'question', NULL),
    ('series events markets', 'active', 'flag', 'active', NULL),
    ('series events markets', 'closed', 'flag', 'closed', NULL),
    ('events markets', 'neg_risk', 'flag', 'negRisk', NULL),
    ('markets', 'accepting_orders', 'flag', 'acceptingOrders', NULL),
    ('series events markets', 'created_at', 'instant', 'createdAt', NULL),
    ('series events markets', 'updated_at', 'instant', 'updatedAt', NULL),
    ('events markets', 'end_date', 'instant', 'endDate', NULL),
    ('events', 'game_start_time', 'instant', 'startTime', 'gameStartTime'),
    ('markets', 'game_start_time', 'instant', 'gameStartTime', NULL),
    ('series markets', 'volume24hr', 'money', 'volume24hr', NULL),
    ('series events', 'volume', 'money', 'volume', NULL),
    ('markets', 'volume', 'money', 'volumeNum', 'volume'),
    ('series', 'liquidity', 'money', 'liquidity', NULL),
    ('markets', 'liquidity', 'money', 'liquidityNum', 'liquidity'),
    ('markets', 'last_trade_price', 'price', 'lastTradePrice', NULL),
    ('markets', 'best_bid', 'price', 'bestBid', NULL),
    ('markets', 'best_ask', 'price', 'bestAsk', NULL),
    ('markets', 'outcomes', 'list', 'outcomes', NULL),
    ('markets', 'outcome_prices', 'list', 'outcomePrices', NULL),
    ('markets', 'clob_token_ids', 'list', 'clobTokenIds', NULL)
), texts AS (
    SELECT table_name, row_id, run_id, entity_id, col, kind, document IS NOT NULL AS is_object,
        CASE WHEN fallback IS NULL THEN json_extract_string(document, field) ELSE coalesce(
            nullif(json_extract_string(document, field), ''),
            if(kind = 'id', 'market_', '') || json_extract_string(document, fallback)
        ) END AS txt
    FROM bronze_documents
    JOIN (SELECT 'raw_' || unnest(split(tables, ' ')) AS table_name, * FROM fields)
        USING (table_name)
), parsed AS (
    SELECT *,
        CASE WHEN kind IN ('money', 'price') AND is_object THEN CASE
            WHEN coalesce(txt, '') = '' THEN '0'
            WHEN regexp_full_match(txt, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') THEN trim(txt)
        END END AS digits,
        TRY_CAST(digits AS DECIMAL(20, 6)) AS money,
        TRY_CAST(money AS DECIMAL(10, 6)) AS price,
        CASE WHEN kind = 'flag' THEN CASE
            WHEN txt IS NULL THEN false
            WHEN lower(trim(txt, ' ')) IN ('true', 't', 'yes', 'y', 'on', '1') THEN true
            WHEN lower(trim(txt, ' ')) IN ('false', 'f', 'no', 'n', 'off', '0') THEN false
        END END AS flag,
        TRY_CAST(CASE WHEN kind = 'instant' THEN CASE
            WHEN regexp_full_match(
                txt, '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d(:?\d\d)?)'
            ) THEN txt
            WHEN regexp_full_match(txt, '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d{1,6})?')
                THEN txt || 'Z'
            WHEN regexp_full_match(txt, '\d{4}-\d\d-\d\d|\d{8}|[A-Z][a-z]+ \d\d?, \d{4}')
                THEN try_strptime(txt, ['%Y-%m-%d', '%Y%m%d', '%B %d, %Y'])::VARCHAR || 'Z'
        END END AS TIMESTAMPTZ) AS instant,
        CASE WHEN kind = 'list' AND json_type(TRY_CAST(txt AS JSON)) = 'ARRAY'
            THEN json_extract_string(TRY_CAST(txt AS JSON), '$[*]') END AS items
    FROM texts
)
SELECT *,
    CASE kind
        WHEN 'id' THEN txt IS NULL
        WHEN 'money' THEN money IS NULL
        WHEN 'price' THEN price IS NULL
        WHEN 'flag' THEN flag IS NULL
        WHEN 'instant' THEN instant IS NULL AND coalesce(txt, '') <> ''
        WHEN 'list' THEN items IS NULL AND coalesce(txt, '') <> ''
        ELSE false
    END AS bad
FROM parsed
