-- Model-ready rows with the live model's raw rate and forecast.
WITH RECURSIVE walk AS (
    SELECT row_key, node_id FROM keyed_of_$rows JOIN model_nodes ON node_depth = 0 AND model_name = 'live'
    UNION ALL
    SELECT row_key, CASE WHEN feature_value <= threshold THEN left_id ELSE right_id END
    FROM walk JOIN model_nodes USING (node_id) JOIN inputs_of_$rows USING (row_key, feature)
), rates AS (
    SELECT row_key, coalesce(sum(tree_weight * leaf_value), 0) AS raw_rate
    FROM walk JOIN model_nodes USING (node_id)
    GROUP BY row_key
)
SELECT *, least(greatest(raw_rate, 0), 1) AS pred_pass_rate, pred_pass_rate * tc_dangky AS pred_tc_hoanthanh
FROM keyed_of_$rows JOIN rates USING (row_key)
