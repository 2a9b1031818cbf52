-- Results that contradict themselves.
WITH flags AS (
    SELECT ma_so_sv, hoc_ky,
           (tc_hoanthanh > tc_dangky) IS TRUE AS over_completed,
           tc_dangky IS NULL OR tc_hoanthanh IS NULL OR tc_dangky <= 0 OR tc_hoanthanh < 0 AS bad_credits,
           gpa IS NULL OR cpa IS NULL AS missing_grade,
           (least(gpa, cpa) < 0 OR greatest(gpa, cpa) > 4) IS TRUE AS grade_out_of_range,
           (cpa < min(gpa) OVER so_far OR cpa > max(gpa) OVER so_far) IS TRUE AS cpa_conflict,
           (gpa = 0 AND tc_hoanthanh > 0) IS TRUE AS rate_conflict,
           (start_year < nam_tuyensinh) IS TRUE AS before_admission
    FROM panel
    LEFT JOIN current_admission USING (ma_so_sv)
    WINDOW so_far AS (PARTITION BY ma_so_sv ORDER BY step)
)
SELECT * FROM flags
WHERE over_completed OR bad_credits OR missing_grade OR grade_out_of_range
   OR cpa_conflict OR rate_conflict OR before_admission
