-- Risk by cohort and method, with subtotals.
SELECT ['cohort_method', 'cohort', 'method', 'all'][grouping(nam_tuyensinh, ptxt) + 1] AS level,
       nam_tuyensinh, ptxt, count(*) AS n_requests, count(DISTINCT r.ma_so_sv) AS n_students,
       count(*) FILTER (band = 'high') AS n_high,
       count(*) FILTER (band = 'medium') AS n_medium,
       count(*) FILTER (band = 'low') AS n_low,
       avg(pred_pass_rate) AS mean_rate, sum(risk_score * greatest(tc_dangky, 0)) AS credits_at_risk
FROM forecast_requests r
JOIN risk_bands USING (request_id)
LEFT JOIN current_admission a ON a.ma_so_sv = r.ma_so_sv
GROUP BY CUBE (nam_tuyensinh, ptxt)
HAVING count(*) > 0
