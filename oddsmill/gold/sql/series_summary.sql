-- Each series with the markets of its linked and of its own events.
-- uses: primary_links
SELECT s.series_id, s.title AS series_title,
    count(DISTINCT l.event_id) AS linked_events,
    coalesce(sum(m.volume24hr), 0)::DECIMAL(30, 6) AS linked_volume24hr,
    count(DISTINCT p.event_id) AS primary_events,
    count(m.condition_id) FILTER (p.event_id IS NOT NULL) AS market_count,
    coalesce(sum(m.volume24hr) FILTER (p.event_id IS NOT NULL), 0)::DECIMAL(30, 6)
        AS total_volume24hr,
    coalesce(sum(m.volume) FILTER (p.event_id IS NOT NULL), 0)::DECIMAL(30, 6) AS total_volume
FROM silver_series AS s
LEFT JOIN silver_event_series AS l ON l.series_id = s.series_id
LEFT JOIN primary_links AS p ON p.event_id = l.event_id AND p.series_id = l.series_id
LEFT JOIN silver_markets AS m ON m.event_id = l.event_id
GROUP BY 1, 2
