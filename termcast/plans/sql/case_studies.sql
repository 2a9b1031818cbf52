-- The five best and five worst holdout forecasts.
WITH misses AS (
    SELECT *, round(abs(pred_tc_hoanthanh - tc_hoanthanh), 9) AS miss FROM holdout_outcomes
), ranked AS (
    SELECT 'best' AS kind, row_number() OVER (ORDER BY miss, ma_so_sv) AS place, * FROM misses
    UNION ALL
    SELECT 'worst', row_number() OVER (ORDER BY miss DESC, ma_so_sv), * FROM misses
)
SELECT kind, ranked.place::INT AS rank_no, ma_so_sv, tc_dangky::INT AS tc_dangky, tc_hoanthanh, pred_tc_hoanthanh,
       feature AS top_feature, attribution AS top_attribution
FROM ranked JOIN attributions_of_holdout a USING (row_key)
WHERE ranked.place <= 5 AND a.rank_no = 1
