-- Each request's forecast from the snapshot term.
SELECT request_id, ma_so_sv, raw_rate, pred_pass_rate, pred_tc_hoanthanh FROM forecasts_of_prediction_frame
