-- Missing and unusable values in the requests.
WITH cells AS (
    SELECT unnest(['ma_so_sv', 'hoc_ky', 'tc_dangky']) AS column_name,
           unnest([nullif(ma_so_sv, ''), nullif(hoc_ky, ''), tc_dangky::VARCHAR]) AS written,
           unnest([ma_so_sv = trim(ma_so_sv, ' '), standard_label IS NOT NULL, tc_dangky BETWEEN 1 AND 40]) AS usable
    FROM terms_of_forecast_requests
)
SELECT column_name, count(*) AS n_rows, count(*) - count(written) AS n_missing,
       count(written) FILTER (NOT usable) AS n_unusable
FROM cells
GROUP BY column_name
