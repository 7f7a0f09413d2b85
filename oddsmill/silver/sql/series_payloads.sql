-- Every series row in the silver columns.
-- uses: payload_values
SELECT row_id, run_id, entity_id, NOT bool_or(bad) AS readable,
    max(txt) FILTER (col = 'series_id') AS series_id,
    max(txt) FILTER (col = 'slug') AS slug,
    trim(coalesce(max(txt) FILTER (col = 'title'), ''), ' ') AS title,
    max(txt) FILTER (col = 'series_type') AS series_type,
    max(txt) FILTER (col = 'recurrence') AS recurrence,
    max(flag) FILTER (col = 'active') AS active,
    max(flag) FILTER (col = 'closed') AS closed,
    max(money) FILTER (col = 'volume24hr') AS volume24hr,
    max(money) FILTER (col = 'volume') AS volume,
    max(money) FILTER (col = 'liquidity') AS liquidity,
    max(instant) FILTER (col = 'created_at') AS created_at,
    max(instant) FILTER (col = 'updated_at') AS updated_at
FROM payload_values WHERE table_name = 'raw_series' GROUP BY 1, 2, 3
