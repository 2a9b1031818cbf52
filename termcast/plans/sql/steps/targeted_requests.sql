-- The requests with the term to forecast.
SELECT request_id, ma_so_sv, tc_dangky, coalesce(standard_label, 'HK1 2024-2025') AS target_term,
       coalesce(start_year, 2024) AS start_year, coalesce(term_no, 1) AS term_no
FROM terms_of_forecast_requests
