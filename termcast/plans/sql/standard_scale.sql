-- Inputs standardised by the training rows.
WITH moments AS (
    SELECT avg(COLUMNS('^(gpa|cpa|tc_dangky|score_gap)$')) AS 'mean_\1',
           coalesce(nullif(stddev_pop(COLUMNS('^(gpa|cpa|tc_dangky|score_gap)$')), 0), 1) AS 'spread_\1'
    FROM feature_table JOIN strict_time_split USING (ma_so_sv, hoc_ky)
    WHERE split = 'train'
)
SELECT ma_so_sv, hoc_ky,
       (gpa - mean_gpa) / spread_gpa AS z_gpa,
       (cpa - mean_cpa) / spread_cpa AS z_cpa,
       (tc_dangky - mean_tc_dangky) / spread_tc_dangky AS z_tc_dangky,
       (score_gap - mean_score_gap) / spread_score_gap AS z_score_gap,
       CASE WHEN tc_hoanthanh >= 0 THEN ln(1 + tc_hoanthanh::DOUBLE) END AS log_credits
FROM feature_table, moments
