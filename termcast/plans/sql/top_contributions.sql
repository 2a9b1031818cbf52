-- Each request's eight largest attributions.
SELECT request_id, rank_no, feature, attribution, CASE WHEN is_up THEN 'up' ELSE 'down' END AS direction
FROM keyed_of_prediction_frame JOIN attributions_of_prediction_frame USING (row_key)
WHERE rank_no <= 8
