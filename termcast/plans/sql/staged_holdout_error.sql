-- Each saved model's holdout error after each tree.
WITH misses AS (
    SELECT model_name, tree_no,
           sum(output) OVER (PARTITION BY row_key, model_name ORDER BY tree_no) - pass_rate AS miss
    FROM keyed_of_holdout JOIN tree_outputs_of_holdout USING (row_key)
), errors AS (
    SELECT model_name, tree_no, sqrt(avg(miss * miss)) AS rmse FROM misses GROUP BY ALL
), best AS (
    SELECT *, (SELECT tree_no FROM errors past
               WHERE past.model_name = own.model_name AND past.tree_no <= own.tree_no
               ORDER BY round(past.rmse, 9), past.tree_no LIMIT 1) AS best_tree_no
    FROM errors own
)
SELECT *, bool_or(tree_no - best_tree_no >= 50) OVER (PARTITION BY model_name ORDER BY tree_no) AS stopped
FROM best
