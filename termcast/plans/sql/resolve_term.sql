-- Each upload's snapshot term.
WITH sizes AS (
    SELECT hoc_ky, start_year, term_no, count(*) AS n_students FROM current_records GROUP BY ALL
), resolved AS (
    SELECT upload_id, hoc_ky IS NULL AS fell_back,
           coalesce(hoc_ky, (SELECT arg_max(hoc_ky, [start_year, term_no]) FROM sizes)) AS resolved_term
    FROM uploads LEFT JOIN sizes ON hoc_ky = coalesce(snapshot_term, 'HK2 2023-2024')
)
SELECT upload_id, resolved_term, fell_back, n_students FROM resolved JOIN sizes ON hoc_ky = resolved_term
