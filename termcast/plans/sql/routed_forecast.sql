-- The model, the last term or the peers, by the length of the student's history.
SELECT request_id, m.ma_so_sv, n_previous,
       CASE WHEN n_previous >= 2 THEN 'model'
            WHEN n_previous = 1 AND pred_last IS NOT NULL THEN 'naive'
            ELSE 'fallback' END AS source,
       greatest(CASE source WHEN 'model' THEN m.pred_tc_hoanthanh WHEN 'naive' THEN pred_last
                            ELSE rate * tc_dangky END, 0) AS pred_tc_hoanthanh
FROM forecasts_of_asof_features m
JOIN naive_forecast USING (request_id)
JOIN peer_rates USING (request_id)
