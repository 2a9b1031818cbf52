-- Admission scores filled with the cohort's median.
WITH medians AS (
    SELECT nam_tuyensinh, median(diem_trungtuyen) AS score, median(diem_chuan) AS cutoff
    FROM current_admission
    GROUP BY nam_tuyensinh
)
SELECT ma_so_sv, nam_tuyensinh,
       coalesce(a.diem_trungtuyen, score) AS diem_trungtuyen, coalesce(a.diem_chuan, cutoff) AS diem_chuan,
       a.diem_trungtuyen IS NULL AND score IS NOT NULL AS score_filled,
       a.diem_chuan IS NULL AND cutoff IS NOT NULL AS cutoff_filled
FROM current_admission a
LEFT JOIN medians USING (nam_tuyensinh)
