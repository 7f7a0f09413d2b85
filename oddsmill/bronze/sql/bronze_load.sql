-- Each landed run's counters.
-- uses: delivered_children, two_pass_market_merge, failed_request_fanout, events_not_returned
SELECT run_id,
    (SELECT count(*) FROM delivered_documents WHERE run_id = r.run_id AND endpoint = '/events')
        AS events_fetched,
    (SELECT count(*) FROM two_pass_market_merge WHERE run_id = r.run_id) AS markets_fetched,
    (SELECT count(DISTINCT child_id) FROM delivered_children
        WHERE run_id = r.run_id AND kind = 'series') AS series_fetched,
    (SELECT count(*) FROM two_pass_market_merge WHERE run_id = r.run_id AND NOT quoted)
        AS fallback_markets,
    (SELECT count(*) FROM failed_request_fanout WHERE run_id = r.run_id AND entity_type = 'event')
        + (SELECT count(*) FROM events_not_returned WHERE run_id = r.run_id) AS events_failed,
    (SELECT count(*) FROM failed_request_fanout WHERE run_id = r.run_id AND entity_type = 'market')
        AS markets_failed
FROM (SELECT DISTINCT run_id FROM api_responses) AS r
