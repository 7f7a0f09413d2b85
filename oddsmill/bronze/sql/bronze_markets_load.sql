-- Stored markets overlaid with each run's last merged document, under the first parent.
-- uses: two_pass_market_merge, market_payloads
WITH landed AS (
    SELECT *, first(event_id) OVER (PARTITION BY run_id, market_id ORDER BY chunk_no) AS parent
    FROM two_pass_market_merge
    QUALIFY row_number() OVER (PARTITION BY run_id, market_id ORDER BY chunk_no DESC) = 1
), stored AS (
    SELECT r.run_id, r.market_id, r.event_id AS parent,
        p.event_id, p.volume24hr, p.volume, p.liquidity
    FROM raw_markets AS r JOIN market_payloads AS p USING (row_id)
)
SELECT run_id, market_id, coalesce(s.parent, l.parent) AS event_id,
    CASE WHEN l.parent IS NULL THEN 'stored' WHEN s.parent IS NULL THEN 'landed' ELSE 'replaced'
    END AS origin,
    if(origin = 'stored', s.event_id, l.event_id) AS payload_event_id,
    if(origin = 'stored', s.volume24hr, l.volume24hr) AS volume24hr,
    if(origin = 'stored', s.volume, l.volume) AS volume,
    if(origin = 'stored', s.liquidity, l.liquidity) AS liquidity
FROM stored AS s FULL JOIN landed AS l USING (run_id, market_id)
