-- The latest posting of each student and valid term.
SELECT ma_so_sv, standard_label AS hoc_ky, start_year, term_no, record_id,
       CASE WHEN isfinite(cpa) THEN cpa END AS cpa,
       CASE WHEN isfinite(gpa) THEN gpa END AS gpa,
       tc_dangky, tc_hoanthanh
FROM terms_of_academic_records
WHERE ma_so_sv <> '' AND standard_label IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ma_so_sv, standard_label ORDER BY posted_at DESC, record_id DESC) = 1
