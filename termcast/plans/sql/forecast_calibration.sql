-- The live model's holdout forecasts against their outcomes, in bands of five points.
SELECT (5 * least(floor(round(pred_pass_rate * 20, 9)), 19))::INT AS from_pct, count(*) AS n_rows,
       avg(pred_pass_rate) AS mean_forecast, avg(least(greatest(pass_rate, 0), 1)) AS mean_actual,
       sum(pred_tc_hoanthanh) AS credits_forecast, sum(tc_hoanthanh)::BIGINT AS credits_completed
FROM holdout_outcomes
GROUP BY ALL
