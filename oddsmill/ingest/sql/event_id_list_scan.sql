-- The first CSV field of each line that is neither empty nor a header.
WITH lines AS (
    SELECT line_no, regexp_replace(line_text, '^\x{FEFF}', '') AS line FROM id_list_lines
), fields AS (
    SELECT line_no,
        CASE WHEN line LIKE '"%'
            THEN replace(regexp_extract(line, '^"((?:[^"]|"")*)', 1), '""', '"')
            ELSE split_part(line, ',', 1)
        END AS field
    FROM lines WHERE line <> ''
)
SELECT line_no, regexp_replace(field, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS event_id
FROM fields WHERE event_id <> 'event_id'
