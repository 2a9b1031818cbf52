-- The features with 0 for null, the label and the holdout.
SELECT f.ma_so_sv, f.hoc_ky,
       CASE WHEN f.hoc_ky = (SELECT hoc_ky FROM chosen_term) THEN 'valid' ELSE 'train' END AS split,
       coalesce(COLUMNS(f.* EXCLUDE (ma_so_sv, hoc_ky)), 0),
       pass_rate
FROM stored_features f
JOIN panel p ON p.ma_so_sv = f.ma_so_sv AND p.hoc_ky = f.hoc_ky
