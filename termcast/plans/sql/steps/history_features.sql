-- The model's history features from rows that pair a key with each earlier term, `back` steps before it.
SELECT * EXCLUDE (back, step, cpa, gpa, tc_dangky, tc_hoanthanh, rate),
       count(back)::INT AS n_previous,
       coalesce(avg(gpa), 0) AS hist_avg_gpa,
       coalesce(stddev_samp(gpa), 0) AS hist_gpa_std,
       coalesce(max(gpa) FILTER (back = 1), 0) AS lag1_gpa,
       coalesce(max(gpa) FILTER (back = 2), 0) AS lag2_gpa,
       coalesce(max(gpa) FILTER (back = 1), 0) - coalesce(avg(gpa), 0) AS trend_gpa,
       coalesce(avg(tc_dangky), 0) AS hist_avg_tc_dangky,
       coalesce(sum(tc_hoanthanh) / nullif(sum(tc_dangky), 0), 1) AS hist_pass_rate,
       coalesce(sum(tc_hoanthanh) FILTER (back > 1) / nullif(sum(tc_dangky) FILTER (back > 1), 0), 1)
           AS lag1_pass_rate,
       coalesce(sum(tc_dangky::BIGINT - tc_hoanthanh), 0)::BIGINT AS total_fail_credits,
       max(rate) FILTER (back = 1) AS last_rate,
       avg(rate) AS mean_rate,
       avg(rate) FILTER (back <= 3) AS last3_rate,
       stddev_samp(rate) AS rate_spread
FROM $rows
GROUP BY ALL
