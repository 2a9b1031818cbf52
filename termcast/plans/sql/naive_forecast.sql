-- Requested credits at the student's own past rates.
SELECT request_id, ma_so_sv,
       coalesce(tc_dangky, 0) * last_rate AS pred_last,
       coalesce(tc_dangky, 0) * mean_rate AS pred_mean,
       coalesce(tc_dangky, 0) * last3_rate AS pred_last3
FROM request_histories
