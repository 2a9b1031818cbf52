-- Grades filled from the student's past, else from the cohort's median.
WITH medians AS (
    SELECT nam_tuyensinh, median(gpa) AS gpa, median(cpa) AS cpa
    FROM current_records JOIN current_admission USING (ma_so_sv)
    GROUP BY nam_tuyensinh
), carried AS (
    SELECT ma_so_sv, hoc_ky,
           arg_min(gpa, back) FILTER (gpa IS NOT NULL) AS gpa, arg_min(cpa, back) FILTER (cpa IS NOT NULL) AS cpa
    FROM earlier_terms
    GROUP BY ma_so_sv, hoc_ky
)
SELECT ma_so_sv, hoc_ky,
       coalesce(own.gpa, c.gpa, m.gpa) AS gpa,
       CASE WHEN own.gpa IS NOT NULL THEN 'own' WHEN c.gpa IS NOT NULL THEN 'carried'
            WHEN m.gpa IS NOT NULL THEN 'cohort' ELSE 'none' END AS gpa_source,
       coalesce(own.cpa, c.cpa, m.cpa) AS cpa,
       CASE WHEN own.cpa IS NOT NULL THEN 'own' WHEN c.cpa IS NOT NULL THEN 'carried'
            WHEN m.cpa IS NOT NULL THEN 'cohort' ELSE 'none' END AS cpa_source
FROM current_records own
JOIN carried c USING (ma_so_sv, hoc_ky)
LEFT JOIN current_admission USING (ma_so_sv)
LEFT JOIN medians m USING (nam_tuyensinh)
