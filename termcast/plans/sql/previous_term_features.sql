-- The results one and two rows back.
SELECT own.ma_so_sv, own.hoc_ky, one.tc_dangky AS prev_tc_dangky, one.tc_hoanthanh AS prev_tc_hoanthanh,
       one.cpa AS prev_cpa, one.gpa AS prev_gpa, two.gpa AS prev_gpa2, one.rate AS prev_rate,
       one.gpa - two.gpa AS delta_gpa, one.rate - two.rate AS delta_rate
FROM panel own
LEFT JOIN panel one ON one.ma_so_sv = own.ma_so_sv AND one.step = own.step - 1
LEFT JOIN panel two ON two.ma_so_sv = own.ma_so_sv AND two.step = own.step - 2
