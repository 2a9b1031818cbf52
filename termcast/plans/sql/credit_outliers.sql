-- Loads outside the fences of their term or student.
WITH quartiles AS (
    SELECT ma_so_sv, hoc_ky, tc_dangky,
           quantile_cont(tc_dangky::DOUBLE, [0.25, 0.75]) OVER (PARTITION BY hoc_ky) AS t,
           quantile_cont(tc_dangky::DOUBLE, [0.25, 0.75]) OVER (PARTITION BY ma_so_sv) AS s,
           count(*) OVER (PARTITION BY ma_so_sv) AS n
    FROM current_records
    WHERE tc_dangky IS NOT NULL
)
SELECT ma_so_sv, hoc_ky, tc_dangky,
       greatest(t[1] - tc_dangky, tc_dangky - t[2]) > 1.5 * (t[2] - t[1]) AS by_term,
       greatest(s[1] - tc_dangky, tc_dangky - s[2]) > 1.5 * (s[2] - s[1]) AND n >= 4 AS by_student
FROM quartiles
WHERE by_term OR by_student
