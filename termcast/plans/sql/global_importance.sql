-- The live model's features by gain and by mean absolute attribution on the holdout.
WITH splits AS (
    SELECT feature, count(*) AS n, sum(gain) / nullif(sum(sum(gain)) OVER (), 0) AS share
    FROM model_nodes
    WHERE model_name = 'live' AND feature IS NOT NULL
    GROUP BY feature
), sizes AS (
    SELECT feature, place, avg(abs(attribution)) AS mean_abs FROM attributions_of_holdout GROUP BY ALL
)
SELECT feature, coalesce(n, 0) AS n_splits, coalesce(share, 0) AS gain_share, mean_abs,
       row_number() OVER (ORDER BY round(gain_share, 9) DESC, place)::INT AS gain_rank,
       row_number() OVER (ORDER BY round(mean_abs, 9) DESC, place)::INT AS attribution_rank,
       attribution_rank <= 10 AS in_top10
FROM sizes LEFT JOIN splits USING (feature)
