-- The three lists of each market's latest snapshot, side by side.
-- uses: latest_market_snapshots
SELECT market_id, position::INT AS position, run_id, outcomes[position] AS outcome,
    TRY_CAST(outcome_prices[position] AS DECIMAL(10, 6)) AS price,
    clob_token_ids[position] AS token_id
FROM latest_market_snapshots,
    unnest(generate_series(1, greatest(len(outcomes), len(outcome_prices), len(clob_token_ids))))
        AS positions (position)
