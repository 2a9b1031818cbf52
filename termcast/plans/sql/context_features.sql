-- The features from admission and the calendar for each panel row.
SELECT * EXCLUDE (start_year, term_no, record_id, cpa, gpa, tc_dangky, tc_hoanthanh)
FROM context_of_current_records
