-- For each request, the mean term rate of the first of the student's groups that has one.
WITH rated AS (SELECT * FROM panel LEFT JOIN current_admission USING (ma_so_sv))
SELECT request_id,
       CASE WHEN of_cohort IS NOT NULL THEN 'cohort' WHEN of_method IS NOT NULL THEN 'method'
            WHEN of_subjects IS NOT NULL THEN 'subject_group' ELSE 'global' END AS level,
       coalesce(of_cohort, of_method, of_subjects, (SELECT avg(rate) FROM panel)) AS rate
FROM forecast_requests
LEFT JOIN current_admission USING (ma_so_sv)
LEFT JOIN (SELECT nam_tuyensinh, avg(rate) AS of_cohort FROM rated GROUP BY ALL) USING (nam_tuyensinh)
LEFT JOIN (SELECT ptxt, avg(rate) AS of_method FROM rated GROUP BY ALL) USING (ptxt)
LEFT JOIN (SELECT tohop_xt, avg(rate) AS of_subjects FROM rated GROUP BY ALL) USING (tohop_xt)
