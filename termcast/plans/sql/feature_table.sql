-- All features and the label of each student and term.
SELECT ma_so_sv, hoc_ky, cpa, gpa, tc_hoanthanh, tohop_xt,
       tc_dangky, so_nam_hoc, covid_online_thpt, covid_online_dh, hist_avg_gpa, hist_avg_tc_dangky,
       hist_pass_rate, hist_gpa_std, total_fail_credits, lag1_gpa, lag2_gpa, lag1_pass_rate, trend_gpa,
       load_ratio, score_gap, diem_trungtuyen, diem_chuan, nam_tuyensinh, COLUMNS('^ptxt_'), avg_score,
       pass_rate
FROM context_of_current_records
JOIN gpa_history USING (ma_so_sv, hoc_ky)
JOIN credit_history USING (ma_so_sv, hoc_ky)
