-- Event and market rows with their UTC day of ingestion.
SELECT 'raw_events' AS table_name, run_id, event_id AS entity_id, raw_payload,
    make_timestamp(epoch_us(ingested_at))::DATE AS ingest_date
FROM raw_events
UNION ALL
SELECT 'raw_markets', run_id, market_id, raw_payload, make_timestamp(epoch_us(ingested_at))::DATE
FROM raw_markets
