-- The heaviest lighter load at which an at-risk request is forecast to be safe.
SELECT request_id, own.ma_so_sv, own.tc_dangky::INT AS tc_dangky, own.pred_pass_rate,
       (max(tried.tc_dangky) FILTER (round(tried.pred_pass_rate, 9) >= 0.8))::INT AS advised_load,
       arg_max(tried.pred_pass_rate, tried.tc_dangky) FILTER (round(tried.pred_pass_rate, 9) >= 0.8) AS advised_rate,
       advised_load * advised_rate AS advised_credits,
       max(tried.pred_pass_rate) AS best_rate
FROM forecasts_of_asof_features own
JOIN forecasts_of_lighter_loads tried USING (request_id)
WHERE round(own.pred_pass_rate, 9) < 0.8
GROUP BY request_id, own.ma_so_sv, own.tc_dangky, own.pred_pass_rate
