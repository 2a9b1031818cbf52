-- The range and direction of each feature's attributions on the holdout.
SELECT feature, min(attribution) AS min_attribution, avg(attribution) AS mean_attribution,
       max(attribution) AS max_attribution, count(*) FILTER (NOT is_up) / count(*) AS share_down,
       CASE WHEN min(feature_value) < max(feature_value) THEN regr_slope(attribution, feature_value) END AS slope
FROM attributions_of_holdout
GROUP BY feature
