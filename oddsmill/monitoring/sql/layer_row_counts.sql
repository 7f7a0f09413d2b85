-- Row counts in all three layers.
SELECT 'bronze.raw_events' AS tbl, count(*) AS row_count FROM raw_events
UNION ALL SELECT 'bronze.raw_markets', count(*) FROM raw_markets
UNION ALL SELECT 'silver.events', count(*) FROM silver_events
UNION ALL SELECT 'silver.markets', count(*) FROM silver_markets
UNION ALL SELECT 'gold.market_enriched', count(*)
    FROM silver_markets SEMI JOIN silver_events USING (event_id)
UNION ALL SELECT 'gold.event_summary', count(*) FROM silver_events
