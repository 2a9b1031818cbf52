-- The last admission entry of each student.
WITH entries AS (
    SELECT ma_so_sv, admission_id, nam_tuyensinh, ptxt, tohop_xt,
           CASE WHEN isfinite(diem_trungtuyen) THEN diem_trungtuyen END AS diem_trungtuyen,
           CASE WHEN isfinite(diem_chuan) THEN diem_chuan END AS diem_chuan
    FROM admission
    WHERE ma_so_sv <> ''
), per_student AS (
    SELECT max(admission_id) AS admission_id, count(*) AS n_entries,
           count(DISTINCT (nam_tuyensinh, ptxt, tohop_xt, diem_trungtuyen, diem_chuan)) > 1 AS conflicting
    FROM entries
    GROUP BY ma_so_sv
)
SELECT entries.*, n_entries, conflicting FROM entries JOIN per_student USING (admission_id)
