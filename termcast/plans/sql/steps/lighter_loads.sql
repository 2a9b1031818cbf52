-- Each at-risk request with its own load and every lighter one, as far as any split could tell them apart.
WITH highest AS (
    SELECT coalesce(max(abs(threshold)), 0) AS cut FROM model_nodes WHERE feature IN ('TC_DANGKY', 'LOAD_RATIO')
), loads AS (
    SELECT request_id,
           unnest(list_append(range(1, least(tc_dangky, 2 + cut * greatest(abs(hist_avg_tc_dangky), 1))::BIGINT),
                              tc_dangky::BIGINT))::DOUBLE AS load
    FROM forecasts_of_asof_features, highest
    WHERE tc_dangky > 0 AND round(pred_pass_rate, 9) < 0.8
)
SELECT * EXCLUDE (load) REPLACE (load AS tc_dangky, load / coalesce(nullif(hist_avg_tc_dangky, 0), 1) AS load_ratio)
FROM asof_features JOIN loads USING (request_id)
