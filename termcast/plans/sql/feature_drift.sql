-- The distance between each feature's distribution among the requests and among the training rows.
WITH sides AS (
    SELECT 'snapshot' AS frame, false AS trained, feature, feature_value FROM inputs_of_prediction_frame
    UNION ALL SELECT 'fresh', false, feature, feature_value FROM inputs_of_asof_features
    UNION ALL SELECT unnest(['snapshot', 'fresh']), true, feature, feature_value FROM inputs_of_training_matrix
), placed AS (
    SELECT *, round(feature_value, 9) AS x,
           count_if(trained) OVER so_far / count_if(trained) OVER whole AS train_share,
           count_if(NOT trained) OVER so_far / count_if(NOT trained) OVER whole AS request_share,
           min(x) FILTER (trained) OVER whole AS lowest,
           max(x) FILTER (trained) OVER whole AS highest
    FROM sides
    WINDOW whole AS (PARTITION BY frame, feature), so_far AS (PARTITION BY frame, feature ORDER BY x)
)
SELECT frame, feature, count(*) FILTER (trained) AS n_train, count(*) FILTER (NOT trained) AS n_requests,
       avg(feature_value) FILTER (trained) AS train_mean, avg(feature_value) FILTER (NOT trained) AS request_mean,
       max(abs(train_share - request_share)) AS distance,
       count(*) FILTER (x < lowest OR x > highest) AS n_outside
FROM placed
GROUP BY frame, feature
