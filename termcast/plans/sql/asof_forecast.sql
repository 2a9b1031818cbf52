-- Each request's forecast from fresh features, against that from the snapshot.
SELECT request_id, fresh.ma_so_sv, fresh.pred_pass_rate, fresh.pred_tc_hoanthanh,
       fresh.pred_pass_rate - stale.pred_pass_rate AS rate_change
FROM forecasts_of_asof_features fresh
JOIN credit_forecast stale USING (request_id)
