-- Each request's risk, band and advice.
SELECT request_id, ma_so_sv, pred_pass_rate, 1 - pred_pass_rate AS risk_score,
       CASE WHEN pred_pass_rate >= 0.7 THEN 'low' WHEN pred_pass_rate >= 0.5 THEN 'medium' ELSE 'high' END AS band,
       CASE WHEN pred_pass_rate > 0.8 THEN 'normal' WHEN pred_pass_rate >= 0.6 THEN 'monitor' ELSE 'urgent' END
           AS advice
FROM forecasts_of_asof_features
