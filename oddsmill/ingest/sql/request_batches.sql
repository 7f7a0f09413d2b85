-- The id list in groups of 50.
-- uses: event_id_list_scan
SELECT (place - 1) // 50 AS chunk_no,
    list(event_id ORDER BY line_no) AS event_ids,
    count(*)::INT AS request_limit,
    arg_min(event_id, line_no) || '..' || arg_max(event_id, line_no) AS label
FROM (SELECT *, row_number() OVER (ORDER BY line_no) AS place FROM event_id_list_scan)
GROUP BY 1
