-- Children whose parent is not known at their run.
-- uses: typed_series, typed_events, typed_markets, listed_series
SELECT run_id, 'market_event' AS relation, condition_id AS child_id, event_id AS parent_id,
    event_id IN (SELECT event_id FROM typed_events) AS resolved_later
FROM typed_markets AS m ANTI JOIN silver_events USING (event_id)
WHERE NOT EXISTS (SELECT 1 FROM typed_events WHERE event_id = m.event_id AND run_id <= m.run_id)
UNION
SELECT run_id, 'link_series', event_id, series_id, series_id IN (SELECT series_id FROM typed_series)
FROM listed_series AS l ANTI JOIN silver_series USING (series_id)
WHERE NOT EXISTS (SELECT 1 FROM typed_series WHERE series_id = l.series_id AND run_id <= l.run_id)
