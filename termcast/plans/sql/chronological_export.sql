-- The panel, numbered by student and time.
SELECT row_number() OVER (ORDER BY ma_so_sv, start_year, term_no) AS row_no,
       ma_so_sv, hoc_ky, cpa, gpa, tc_dangky, tc_hoanthanh
FROM current_records
