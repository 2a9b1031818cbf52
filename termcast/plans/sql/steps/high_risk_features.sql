-- The fresh features of the high-risk requests.
SELECT f.*, pred_pass_rate FROM asof_features f JOIN risk_bands USING (request_id) WHERE band = 'high'
