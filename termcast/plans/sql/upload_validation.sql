-- Each upload's status.
WITH shapes AS (
    SELECT upload_id, first(record ORDER BY row_no) AS names, max(row_no)::BIGINT AS n, max(len(record)) AS widest
    FROM upload_records
    GROUP BY upload_id
), judged AS (
    SELECT *, CASE WHEN regexp_full_match(coalesce(csv_text, ''), '\x{FEFF}?(\r?\n)*') THEN 'empty'
                   WHEN names IS NULL OR widest > len(names) THEN 'unreadable'
                   WHEN NOT list_has_all(names, ['MA_SO_SV', 'TC_DANGKY']) THEN 'missing_columns'
                   ELSE 'ok' END AS status
    FROM uploads LEFT JOIN shapes USING (upload_id)
)
SELECT upload_id, status,
       CASE WHEN status <> 'unreadable' THEN names END AS header,
       CASE WHEN status <> 'unreadable' THEN n END AS n_rows
FROM judged
