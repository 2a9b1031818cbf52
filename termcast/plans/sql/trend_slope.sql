-- Least-squares slopes over the earlier rows.
SELECT ma_so_sv, hoc_ky,
       CASE WHEN count(gpa) > 1 THEN regr_slope(gpa, step) ELSE 0 END AS gpa_slope,
       CASE WHEN count(rate) > 1 THEN regr_slope(rate, step) ELSE 0 END AS rate_slope
FROM earlier_terms
GROUP BY ma_so_sv, hoc_ky
