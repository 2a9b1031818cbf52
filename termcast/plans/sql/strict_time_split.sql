-- Each panel row's side of the validation term.
SELECT ma_so_sv, hoc_ky, record_id,
       CASE WHEN [start_year, term_no] < [2023, 2] THEN 'train'
            WHEN [start_year, term_no] = [2023, 2] THEN 'valid'
            ELSE 'unused' END AS split
FROM current_records
