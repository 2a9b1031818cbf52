-- Current records with their position in the student's history and both kinds of completion rate.
SELECT *,
       row_number() OVER (PARTITION BY ma_so_sv ORDER BY start_year, term_no)::INT AS step,
       CASE WHEN tc_dangky > 0 AND tc_hoanthanh IS NOT NULL
            THEN least(greatest(tc_hoanthanh / tc_dangky, 0), 1) END AS rate,
       coalesce(tc_hoanthanh / nullif(tc_dangky, 0), 0) AS pass_rate
FROM current_records
