-- The first 200 rows of the feature table.
SELECT row_no::INT AS row_no, ma_so_sv, hoc_ky, f.tc_dangky, so_nam_hoc, hist_avg_gpa, hist_pass_rate, pass_rate
FROM feature_table f
JOIN chronological_export USING (ma_so_sv, hoc_ky)
WHERE row_no <= 200
