-- Condition ids grouped by the smallest market id that they can reach.
-- uses: typed_markets
WITH RECURSIVE ties AS (
    SELECT condition_id, market_id FROM typed_markets
    UNION SELECT condition_id, market_id FROM silver_markets
), reach (condition_id, market_id) AS (
    SELECT * FROM ties
    UNION
    SELECT r.condition_id, onward.market_id
    FROM reach AS r
    JOIN ties AS back ON back.market_id = r.market_id
    JOIN ties AS onward ON onward.condition_id = back.condition_id
), members AS (
    SELECT condition_id, min(market_id) AS group_id, count(*) AS market_ids FROM reach GROUP BY 1
)
SELECT members.*, count(*) OVER (PARTITION BY group_id) AS condition_ids,
    count(s.condition_id) OVER (PARTITION BY group_id) AS silver_rows
FROM members LEFT JOIN silver_markets AS s ON s.condition_id = members.condition_id
