-- Each tree's weighted leaf value for each model-ready row, under every saved model.
WITH RECURSIVE splits AS MATERIALIZED (
    SELECT node_id, place, threshold, left_id, right_id FROM model_nodes JOIN feature_order USING (feature)
), walk AS (
    SELECT row_key, node_id FROM keyed_of_$rows JOIN model_nodes ON node_depth = 0
    UNION ALL
    SELECT row_key, CASE WHEN feature_value <= threshold THEN left_id ELSE right_id END
    FROM walk JOIN splits USING (node_id) JOIN inputs_of_$rows USING (row_key, place)
)
SELECT row_key, model_name, tree_no, coalesce(sum(tree_weight * leaf_value), 0) AS output
FROM walk JOIN model_nodes USING (node_id)
WHERE leaf_value IS NOT NULL OR node_depth = 0
GROUP BY ALL
