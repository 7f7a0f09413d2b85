-- Each event's smallest primary series.
SELECT event_id, min(series_id) AS series_id FROM silver_event_series WHERE is_primary GROUP BY 1
