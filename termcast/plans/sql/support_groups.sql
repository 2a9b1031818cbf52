-- The requests of new, erratic or overloaded students.
SELECT request_id, ma_so_sv, n_previous = 0 AS is_new,
       (round(rate_spread, 9) > 0.25) IS TRUE AS is_erratic,
       (hist_avg_tc_dangky > 0 AND round(tc_dangky / nullif(hist_avg_tc_dangky, 0), 9) > 1.3) IS TRUE
           AS is_overloaded
FROM request_histories
WHERE ma_so_sv <> '' AND (is_new OR is_erratic OR is_overloaded)
