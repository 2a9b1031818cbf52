-- Each request with the features of the student's own last term.
SELECT r.request_id, r.ma_so_sv, s.last_term, r.tc_dangky::DOUBLE AS tc_dangky,
       f.* EXCLUDE (ma_so_sv, hoc_ky, tc_dangky)
FROM forecast_requests r
LEFT JOIN student_span s ON s.ma_so_sv = r.ma_so_sv
LEFT JOIN stored_features f ON f.ma_so_sv = s.ma_so_sv AND f.hoc_ky = s.last_term
