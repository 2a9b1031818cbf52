-- Each request with the history features going into its target term.
SELECT * FROM targeted_requests JOIN history_features_of_terms_before_requests USING (request_id)
