-- Every market row in the silver columns.
-- uses: payload_values
SELECT row_id, run_id, entity_id, NOT bool_or(bad) AS readable,
    max(txt) FILTER (col = 'condition_id') AS condition_id,
    max(txt) FILTER (col = 'market_id') AS market_id,
    max(txt) FILTER (col = 'event_id') AS event_id,
    max(txt) FILTER (col = 'question') AS question,
    max(txt) FILTER (col = 'slug') AS slug,
    max(instant) FILTER (col = 'end_date') AS end_date,
    max(instant) FILTER (col = 'game_start_time') AS game_start_time,
    max(money) FILTER (col = 'volume') AS volume,
    max(money) FILTER (col = 'volume24hr') AS volume24hr,
    max(money) FILTER (col = 'liquidity') AS liquidity,
    max(flag) FILTER (col = 'active') AS active,
    max(flag) FILTER (col = 'closed') AS closed,
    max(flag) FILTER (col = 'accepting_orders') AS accepting_orders,
    max(flag) FILTER (col = 'neg_risk') AS neg_risk,
    max(items) FILTER (col = 'outcomes') AS outcomes,
    max(items) FILTER (col = 'outcome_prices') AS outcome_prices,
    max(items) FILTER (col = 'clob_token_ids') AS clob_token_ids,
    max(price) FILTER (col = 'last_trade_price') AS last_trade_price,
    max(price) FILTER (col = 'best_bid') AS best_bid,
    max(price) FILTER (col = 'best_ask') AS best_ask,
    max(instant) FILTER (col = 'created_at') AS created_at,
    max(instant) FILTER (col = 'updated_at') AS updated_at
FROM payload_values WHERE table_name = 'raw_markets' GROUP BY 1, 2, 3
