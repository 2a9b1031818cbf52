-- The live model's holdout errors by group of students.
WITH segments AS (
    SELECT unnest(['cohort', 'method', 'subject_group', 'history']) AS dimension,
           unnest([a.nam_tuyensinh::VARCHAR, a.ptxt, a.tohop_xt, n_previous::VARCHAR]) AS segment,
           pass_rate, raw_rate - pass_rate AS miss
    FROM forecasts_of_holdout
    JOIN term_sequence USING (ma_so_sv, hoc_ky)
    LEFT JOIN current_admission a USING (ma_so_sv)
)
SELECT dimension, segment, count(*) AS n_rows, avg(pass_rate) AS mean_actual, avg(miss) AS bias,
       sqrt(avg(miss * miss)) AS rmse
FROM segments
GROUP BY dimension, segment
