-- Raw postings with their student's admission values.
SELECT p.record_id, p.ma_so_sv, p.hoc_ky, a.admission_id IS NOT NULL AS admitted,
       a.nam_tuyensinh, a.ptxt, a.tohop_xt, a.diem_trungtuyen, a.diem_chuan
FROM academic_records p
LEFT JOIN current_admission a USING (ma_so_sv)
