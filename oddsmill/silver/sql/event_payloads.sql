-- Every event row in the silver columns.
-- uses: payload_values
SELECT row_id, run_id, entity_id, NOT bool_or(bad) AS readable,
    max(txt) FILTER (col = 'event_id') AS event_id,
    max(txt) FILTER (col = 'ticker') AS ticker,
    max(txt) FILTER (col = 'slug') AS slug,
    trim(coalesce(max(txt) FILTER (col = 'title'), ''), ' ') AS title,
    max(txt) FILTER (col = 'description') AS description,
    max(instant) FILTER (col = 'game_start_time') AS game_start_time,
    max(instant) FILTER (col = 'end_date') AS end_date,
    max(instant) FILTER (col = 'created_at') AS created_at,
    max(instant) FILTER (col = 'updated_at') AS updated_at,
    max(flag) FILTER (col = 'active') AS active,
    max(flag) FILTER (col = 'closed') AS closed,
    max(flag) FILTER (col = 'neg_risk') AS neg_risk,
    max(money) FILTER (col = 'volume') AS volume,
    max(txt) FILTER (col = 'series_slug') AS series_slug
FROM payload_values WHERE table_name = 'raw_events' GROUP BY 1, 2, 3
