-- The credit record going into each term.
SELECT ma_so_sv, hoc_ky, hist_avg_tc_dangky, hist_pass_rate, lag1_pass_rate, total_fail_credits,
       tc_dangky / coalesce(nullif(hist_avg_tc_dangky, 0), 1) AS load_ratio, pass_rate
FROM history_features_of_earlier_terms
JOIN panel USING (ma_so_sv, hoc_ky)
