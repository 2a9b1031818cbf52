-- Credits and grades in each term by mean, spread and quartiles.
WITH measured AS (
    SELECT hoc_ky, unnest(['tc_dangky', 'tc_hoanthanh', 'gpa', 'cpa']) AS measure,
           unnest([tc_dangky, tc_hoanthanh, gpa, cpa]) AS x
    FROM current_records
)
SELECT hoc_ky, measure, count(x) AS n_values, count(*) - count(x) AS n_missing,
       avg(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value,
       quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS q2, quantile_cont(x, 0.75) AS q3, max(x) AS max_value
FROM measured
GROUP BY hoc_ky, measure
