-- Each student's whole history in one row.
SELECT ma_so_sv, count(*)::INT AS n_terms, arg_min(hoc_ky, step) AS first_term, arg_max(hoc_ky, step) AS last_term,
       coalesce(sum(tc_dangky), 0)::BIGINT AS total_dangky,
       coalesce(sum(tc_hoanthanh), 0)::BIGINT AS total_hoanthanh,
       CASE WHEN count(gpa) > 1 THEN regr_slope(gpa, step) ELSE 0 END AS gpa_slope
FROM panel
GROUP BY ma_so_sv
