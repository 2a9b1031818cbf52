-- The grade record going into each term.
SELECT ma_so_sv, hoc_ky, hist_avg_gpa, hist_gpa_std, lag1_gpa, lag2_gpa, trend_gpa
FROM history_features_of_earlier_terms
