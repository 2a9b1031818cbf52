-- The records of the well-quoted uploads as lists of fields; row_no 0 is the header.
WITH texts AS (
    SELECT upload_id, regexp_replace(csv_text, '^\x{FEFF}', '') AS body FROM uploads
), tokenised AS (
    -- A token is a field and what ends it. A CRLF is appended so that the last field has an end too.
    SELECT upload_id, body || chr(13) || chr(10) AS ended,
           regexp_extract_all(ended, '"(?:[^"]|"")*"(?:,|\r?\n)|(?:[^",\n][^,\n]*)?[,\n]') AS tokens
    FROM texts
), tokens AS (
    SELECT upload_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place
    FROM tokenised
    WHERE array_to_string(tokens, '') = ended
), fields AS (
    SELECT upload_id, place, regexp_replace(token, '(,|\r?\n)$', '') AS field,
           count(*) FILTER (suffix(token, chr(10))) OVER (
               PARTITION BY upload_id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS line_no
    FROM tokens
)
SELECT upload_id, (row_number() OVER (PARTITION BY upload_id ORDER BY line_no) - 1)::INT AS row_no,
       list(CASE WHEN prefix(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END ORDER BY place)
           AS record
FROM fields
GROUP BY upload_id, line_no
HAVING list(field) <> ['']
