-- The high-risk requests in order, each with its most negative feature.
WITH factors AS (
    SELECT row_key, first(feature ORDER BY round(attribution, 9), place) AS main_factor
    FROM attributions_of_high_risk_features
    GROUP BY row_key
)
SELECT request_id, ma_so_sv, row_number() OVER (ORDER BY round(pred_pass_rate, 9), request_id) AS rank_no,
       pred_pass_rate, main_factor
FROM keyed_of_high_risk_features JOIN factors USING (row_key)
