-- The requests with the default snapshot term.
SELECT *, (SELECT hoc_ky FROM chosen_term) AS snapshot_term FROM forecast_requests
