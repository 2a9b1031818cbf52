-- Each panel row with each of the student's earlier rows, `back` steps before it; a first term pairs with nulls.
SELECT own.ma_so_sv, own.hoc_ky, own.step - past.step AS back,
       past.step, past.cpa, past.gpa, past.tc_dangky, past.tc_hoanthanh, past.rate
FROM panel own
LEFT JOIN panel past ON past.ma_so_sv = own.ma_so_sv AND past.step < own.step
