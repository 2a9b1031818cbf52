-- Requests by what is known about their student.
WITH covered AS (
    SELECT ma_so_sv, tc_dangky,
           CASE WHEN coalesce(ma_so_sv, '') = '' THEN 'no_id'
                WHEN ma_so_sv IN (SELECT ma_so_sv FROM current_records JOIN chosen_term USING (hoc_ky))
                    THEN 'in_snapshot'
                WHEN ma_so_sv IN (SELECT ma_so_sv FROM current_records) THEN 'other_terms'
                WHEN ma_so_sv IN (SELECT ma_so_sv FROM current_admission) THEN 'admitted_only'
                ELSE 'unknown' END AS coverage
    FROM forecast_requests
)
SELECT coverage, count(*) AS n_requests, count(DISTINCT nullif(ma_so_sv, '')) AS n_students,
       coalesce(sum(tc_dangky), 0)::BIGINT AS credits, count(*) / sum(count(*)) OVER () AS share
FROM covered
GROUP BY coverage
