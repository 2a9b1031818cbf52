-- Each request's attributions.
SELECT request_id, feature, feature_value, attribution, expected_value
FROM keyed_of_prediction_frame JOIN attributions_of_prediction_frame USING (row_key)
