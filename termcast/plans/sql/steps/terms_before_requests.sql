-- Each request with each of the student's rows before its target term; without any it pairs with nulls.
SELECT request_id, max(step) OVER (PARTITION BY request_id) + 1 - step AS back,
       step, cpa, gpa, past.tc_dangky, tc_hoanthanh, rate
FROM targeted_requests r
LEFT JOIN panel past
       ON past.ma_so_sv = r.ma_so_sv AND [past.start_year, past.term_no] < [r.start_year, r.term_no]
