-- Five folds in time.
WITH places AS (
    SELECT ma_so_sv, hoc_ky, term_no, dense_rank() OVER (ORDER BY start_year, term_no) AS place
    FROM current_records
), latest AS (
    SELECT DISTINCT hoc_ky, place FROM places WHERE term_no <= 2 AND place > 1 ORDER BY place DESC LIMIT 5
), folds AS (
    SELECT *, row_number() OVER (ORDER BY place)::INT AS fold FROM latest
)
SELECT fold, ma_so_sv, p.hoc_ky, f.hoc_ky AS valid_term,
       CASE WHEN p.place = f.place THEN 'valid' ELSE 'train' END AS split
FROM folds f
JOIN places p ON p.place <= f.place
