-- Per leaf and feature on its path: the values that lead there, above < x <= up_to, and their share of the cover.
WITH RECURSIVE edges AS (
    SELECT child.node_id AS child_id, parent.node_id AS parent_id, parent.feature, parent.node_depth,
           CASE WHEN child.node_id = parent.right_id THEN parent.cut ELSE '-infinity' END AS above,
           CASE WHEN child.node_id = parent.left_id THEN parent.cut ELSE 'infinity' END AS up_to,
           child.cover / parent.cover AS share
    FROM (SELECT *, unnest([left_id, right_id]) AS child_id, coalesce(threshold, '-infinity') AS cut
          FROM model_nodes
          WHERE feature IS NOT NULL) parent
    JOIN model_nodes child ON child.node_id = parent.child_id
), path AS (
    SELECT node_id AS leaf_id, edges.* FROM model_nodes JOIN edges ON child_id = node_id WHERE leaf_value IS NOT NULL
    UNION ALL
    SELECT leaf_id, edges.* FROM path JOIN edges ON edges.child_id = path.parent_id
)
SELECT leaf_id, feature, max(above) AS above, min(up_to) AS up_to, product(share) AS share,
       1 << (row_number() OVER (PARTITION BY leaf_id ORDER BY feature) - 1) AS flag,
       count(*) OVER (PARTITION BY leaf_id)::INT AS n_features
FROM path
WHERE leaf_id IN (SELECT leaf_id FROM path WHERE node_depth = 0)
GROUP BY leaf_id, feature
