-- Ids that repeat or lack an admission entry.
WITH ids AS (
    SELECT ma_so_sv, 'record' AS side FROM academic_records
    UNION ALL SELECT ma_so_sv, 'term' FROM current_records
    UNION ALL SELECT ma_so_sv, 'admission' FROM admission
    UNION ALL SELECT ma_so_sv, 'request' FROM forecast_requests
), counts AS (
    SELECT ma_so_sv,
           count(*) FILTER (side = 'record') AS n_records,
           count(*) FILTER (side = 'term') AS n_terms,
           count(*) FILTER (side = 'admission') AS n_admissions,
           count(*) FILTER (side = 'request') AS n_requests
    FROM ids
    WHERE ma_so_sv IS NOT NULL
    GROUP BY ma_so_sv
)
SELECT *, n_records * greatest(n_admissions, 1) AS joined_rows,
       n_records > n_terms AS spare_records, n_admissions > 1 AS repeated_admission,
       n_requests > 1 AS repeated_request, n_admissions = 0 AS no_admission
FROM counts
WHERE n_records > n_terms OR n_admissions <> 1 OR n_requests > 1
