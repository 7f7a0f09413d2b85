-- Control totals of both marts.
-- uses: market_enriched, event_summary
SELECT 'market_enriched' AS mart, count(*) AS row_count, count(DISTINCT event_id) AS event_count,
    coalesce(sum(volume24hr), 0)::DECIMAL(30, 6) AS volume24hr,
    coalesce(sum(total_volume), 0)::DECIMAL(30, 6) AS total_volume
FROM market_enriched
UNION ALL
SELECT 'event_summary', count(*), count(DISTINCT event_id),
    coalesce(sum(total_volume24hr), 0)::DECIMAL(30, 6),
    coalesce(sum(total_volume), 0)::DECIMAL(30, 6)
FROM event_summary
