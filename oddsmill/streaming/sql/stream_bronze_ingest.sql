-- Where the document that bronze keeps of each entity came from.
-- uses: delivered_documents, delivered_children
SELECT run_id, 'event' AS entity_type, id AS entity_id, response_id, id AS event_id,
    NULL::BOOLEAN AS quoted
FROM delivered_documents WHERE endpoint = '/events'
QUALIFY row_number() OVER (PARTITION BY run_id, id ORDER BY chunk_no, response_id, position) = 1
UNION ALL
SELECT run_id, kind, child_id, response_id, event_id, NULL
FROM delivered_children WHERE kind = 'series'
QUALIFY row_number() OVER (PARTITION BY run_id, child_id ORDER BY fetch_order) = 1
UNION ALL
SELECT run_id, kind, child_id, response_id, event_id, EXISTS (
    SELECT 1 FROM delivered_documents
    WHERE endpoint = '/markets' AND run_id = c.run_id AND chunk_no = c.chunk_no AND id = c.child_id
)
FROM delivered_children AS c WHERE kind = 'market'
QUALIFY row_number() OVER (PARTITION BY run_id, child_id ORDER BY fetch_order DESC) = 1
