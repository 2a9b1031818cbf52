-- Each request with its forecast and note.
SELECT r.*, pred_pass_rate, pred_tc_hoanthanh,
       printf(opening, coalesce(r.tc_dangky::DOUBLE, 'nan')) || feature_lines AS ghi_chu_shap
FROM forecast_requests r
JOIN forecasts_of_prediction_frame USING (request_id)
JOIN notes_of_prediction_frame USING (row_key)
WHERE top_k = 8
