-- The holdout error of each mix of the live model and the last-term baseline.
WITH weighted AS (
    SELECT unnest(range(0, 101, 10))::INT AS weight_pct, tc_dangky, tc_hoanthanh,
           pred_pass_rate AS model, coalesce(prev_rate, pred_pass_rate) AS naive
    FROM holdout_outcomes JOIN previous_term_features USING (ma_so_sv, hoc_ky)
), errors AS (
    SELECT weight_pct, count(*) AS n_rows,
           sqrt(avg(pow(tc_dangky * (weight_pct * model + (100 - weight_pct) * naive) / 100 - tc_hoanthanh, 2)))
               AS rmse
    FROM weighted
    GROUP BY weight_pct
)
SELECT *, row_number() OVER (ORDER BY round(rmse, 9), weight_pct DESC) = 1 AS is_best FROM errors
