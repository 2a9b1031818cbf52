-- The mean of the model's and the last-term forecast.
SELECT request_id, m.ma_so_sv, m.pred_tc_hoanthanh AS model_credits, pred_last AS naive_credits,
       greatest(list_avg([m.pred_tc_hoanthanh, pred_last]), 0) AS pred_tc_hoanthanh
FROM forecasts_of_asof_features m
JOIN naive_forecast USING (request_id)
