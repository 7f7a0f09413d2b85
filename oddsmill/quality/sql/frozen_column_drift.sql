-- Frozen columns that differ from the last readable payload.
-- uses: event_payloads, market_payloads
SELECT * FROM (
    SELECT 'events' AS table_name, s.event_id AS entity_id, p.run_id, list_filter([
        if(s.created_at IS DISTINCT FROM p.created_at, 'created_at', NULL),
        if(s.description IS DISTINCT FROM p.description, 'description', NULL),
        if(s.end_date IS DISTINCT FROM p.end_date, 'end_date', NULL),
        if(s.game_start_time IS DISTINCT FROM p.game_start_time, 'game_start_time', NULL),
        if(s.neg_risk IS DISTINCT FROM p.neg_risk, 'neg_risk', NULL),
        if(s.series_slug IS DISTINCT FROM p.series_slug, 'series_slug', NULL),
        if(s.slug IS DISTINCT FROM p.slug, 'slug', NULL),
        if(s.ticker IS DISTINCT FROM p.ticker, 'ticker', NULL)
    ], lambda name: name IS NOT NULL) AS stale_columns
    FROM silver_events AS s JOIN event_payloads AS p ON s.event_id = p.event_id AND p.readable
    QUALIFY row_number() OVER (PARTITION BY s.event_id ORDER BY p.run_id DESC, p.entity_id DESC) = 1
    UNION ALL
    SELECT 'markets', s.condition_id, p.run_id, list_filter([
        if(s.clob_token_ids IS DISTINCT FROM p.clob_token_ids, 'clob_token_ids', NULL),
        if(s.created_at IS DISTINCT FROM p.created_at, 'created_at', NULL),
        if(s.end_date IS DISTINCT FROM p.end_date, 'end_date', NULL),
        if(s.event_id IS DISTINCT FROM p.event_id, 'event_id', NULL),
        if(s.game_start_time IS DISTINCT FROM p.game_start_time, 'game_start_time', NULL),
        if(s.market_id IS DISTINCT FROM p.market_id, 'market_id', NULL),
        if(s.neg_risk IS DISTINCT FROM p.neg_risk, 'neg_risk', NULL),
        if(s.outcome_prices IS DISTINCT FROM p.outcome_prices, 'outcome_prices', NULL),
        if(s.outcomes IS DISTINCT FROM p.outcomes, 'outcomes', NULL),
        if(s.question IS DISTINCT FROM p.question, 'question', NULL),
        if(s.slug IS DISTINCT FROM p.slug, 'slug', NULL)
    ], lambda name: name IS NOT NULL)
    FROM silver_markets AS s
    JOIN market_payloads AS p ON s.condition_id = p.condition_id AND p.readable
    QUALIFY row_number() OVER (
        PARTITION BY s.condition_id ORDER BY p.run_id DESC, p.entity_id DESC
    ) = 1
)
WHERE len(stale_columns) > 0
