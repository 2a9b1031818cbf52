-- The requests of students without results, at their peers' rate.
SELECT request_id, ma_so_sv, level, rate, rate * greatest(tc_dangky, 0) AS pred_tc_hoanthanh
FROM forecast_requests
JOIN peer_rates USING (request_id)
ANTI JOIN current_records USING (ma_so_sv)
