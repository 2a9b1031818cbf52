-- The requests' snapshot features with the credit history of older reports.
SELECT f.* REPLACE (
           CASE WHEN isfinite(c.hist_pass_rate) THEN c.hist_pass_rate ELSE 0 END AS hist_pass_rate,
           CASE WHEN isfinite(c.lag1_pass_rate) THEN c.lag1_pass_rate ELSE 0 END AS lag1_pass_rate,
           coalesce(c.total_fail_credits, 0)::DOUBLE AS total_fail_credits)
FROM prediction_frame f
LEFT JOIN (SELECT * FROM credit_history_compat JOIN chosen_term USING (hoc_ky)) c ON c.ma_so_sv = f.ma_so_sv
