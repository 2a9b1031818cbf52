-- The features for forecasting credits directly.
WITH numbers AS (
    SELECT ma_so_sv, hoc_ky, tc_dangky, nam_tuyensinh, diem_trungtuyen, diem_chuan,
           diem_trungtuyen - diem_chuan AS diff_diem,
           prev_tc_dangky, prev_tc_hoanthanh, prev_gpa, prev_gpa2, prev_rate, delta_gpa, hist_avg_gpa,
           cpa_mean, total_dangky, total_hoanthanh, overall_rate, rate_mean_3, step - 1 AS n_previous
    FROM panel
    JOIN previous_term_features USING (ma_so_sv, hoc_ky)
    JOIN gpa_history USING (ma_so_sv, hoc_ky)
    JOIN extended_history USING (ma_so_sv, hoc_ky)
    JOIN rolling_stats USING (ma_so_sv, hoc_ky)
    LEFT JOIN impute_by_cohort USING (ma_so_sv)
)
SELECT v.ma_so_sv, v.hoc_ky, split, tc_hoanthanh,
       coalesce(COLUMNS(n.* EXCLUDE (ma_so_sv, hoc_ky)), 0)::DOUBLE, ptxt_vector, tohop_vector
FROM code_vectors_of_current_records v
JOIN strict_time_split s ON s.record_id = v.record_id
JOIN numbers n ON n.ma_so_sv = v.ma_so_sv AND n.hoc_ky = v.hoc_ky
