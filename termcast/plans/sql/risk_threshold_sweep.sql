-- Precision and recall of the at-risk flag per threshold.
WITH thresholds AS (
    SELECT unnest(range(50, 100, 5))::INT AS alpha_pct, raw_rate, tc_dangky, tc_hoanthanh FROM holdout_outcomes
), judged AS (
    SELECT alpha_pct, raw_rate < alpha_pct / 100 AS flagged,
           100 * tc_hoanthanh::BIGINT < alpha_pct * tc_dangky::BIGINT AS at_risk
    FROM thresholds
)
SELECT alpha_pct,
       count(*) FILTER (flagged AND at_risk) AS tp, count(*) FILTER (flagged AND NOT at_risk) AS fp,
       count(*) FILTER (NOT flagged AND at_risk) AS fn, count(*) FILTER (NOT flagged AND NOT at_risk) AS tn,
       avg(at_risk::DOUBLE) FILTER (flagged) AS precision_rate, avg(flagged::DOUBLE) FILTER (at_risk) AS recall_rate
FROM judged
GROUP BY alpha_pct
