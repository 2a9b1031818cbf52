-- Past cumulative grades, rates and totals.
SELECT ma_so_sv, hoc_ky,
       coalesce(avg(cpa), 0) AS cpa_mean, coalesce(stddev_samp(cpa), 0) AS cpa_std,
       coalesce(avg(rate), 0) AS rate_mean, coalesce(stddev_samp(rate), 0) AS rate_std,
       coalesce(sum(tc_dangky), 0)::BIGINT AS total_dangky,
       coalesce(sum(tc_hoanthanh), 0)::BIGINT AS total_hoanthanh,
       coalesce(sum(tc_hoanthanh) / nullif(sum(tc_dangky), 0), 0) AS overall_rate,
       (count(*) FILTER (rate < 0.5))::INT AS n_failing
FROM earlier_terms
GROUP BY ma_so_sv, hoc_ky
