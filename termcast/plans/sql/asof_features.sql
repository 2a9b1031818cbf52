-- Each request's features in its own target term.
WITH features AS (
    SELECT request_id, ma_so_sv, target_term, n_previous,
           tc_dangky, so_nam_hoc, covid_online_thpt, covid_online_dh, hist_avg_gpa, hist_avg_tc_dangky,
           hist_pass_rate, hist_gpa_std, total_fail_credits, lag1_gpa, lag2_gpa, lag1_pass_rate, trend_gpa,
           tc_dangky / coalesce(nullif(hist_avg_tc_dangky, 0), 1) AS load_ratio,
           score_gap, diem_trungtuyen, diem_chuan, nam_tuyensinh, COLUMNS('^ptxt_'), avg_score
    FROM context_of_request_histories
)
SELECT request_id, ma_so_sv, target_term, n_previous,
       coalesce(COLUMNS(* EXCLUDE (request_id, ma_so_sv, target_term, n_previous)), 0)::DOUBLE
FROM features
