-- The keys and the 27 features of the feature table, the features as doubles.
SELECT ma_so_sv, hoc_ky,
       COLUMNS(* EXCLUDE (ma_so_sv, hoc_ky, cpa, gpa, tc_hoanthanh, tohop_xt, pass_rate))::DOUBLE
FROM feature_table
