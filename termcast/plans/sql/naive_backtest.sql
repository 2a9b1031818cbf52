-- The naive methods' errors in every term.
WITH rates AS (
    SELECT hoc_ky, tc_dangky, tc_hoanthanh,
           unnest(['last', 'mean', 'last3']) AS method, unnest([last_rate, mean_rate, last3_rate]) AS past_rate
    FROM current_records JOIN history_features_of_earlier_terms USING (ma_so_sv, hoc_ky)
    WHERE tc_dangky > 0 AND tc_hoanthanh IS NOT NULL
), misses AS (
    SELECT *, tc_dangky * past_rate - tc_hoanthanh AS miss FROM rates WHERE past_rate IS NOT NULL
)
SELECT hoc_ky, method, count(*) AS n_rows, sqrt(avg(miss * miss)) AS rmse,
       avg(abs(miss / nullif(tc_hoanthanh, 0))) AS mape
FROM misses
GROUP BY hoc_ky, method
