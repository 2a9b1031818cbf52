-- Each saved model's holdout accuracy for rates and credits.
WITH scored AS (
    SELECT row_key, model_name, pass_rate, tc_dangky, tc_hoanthanh, sum(output) AS raw_rate
    FROM keyed_of_holdout JOIN tree_outputs_of_holdout USING (row_key)
    GROUP BY ALL
), pairs AS (
    SELECT model_name, 'rate' AS target, pass_rate AS actual, raw_rate - pass_rate AS miss FROM scored
    UNION ALL
    SELECT model_name, 'credits', tc_hoanthanh, least(greatest(raw_rate, 0), 1) * tc_dangky - tc_hoanthanh
    FROM scored
)
SELECT model_name, target, count(miss) AS n_rows, avg(miss * miss) AS mse, sqrt(avg(miss * miss)) AS rmse,
       1 - avg(miss * miss) / nullif(var_pop(actual), 0) AS r2, avg(abs(miss / nullif(actual, 0))) AS mape
FROM pairs
GROUP BY model_name, target
