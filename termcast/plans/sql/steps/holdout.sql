-- The validation rows of the training matrix, with their completed credits.
SELECT m.*, tc_hoanthanh
FROM training_matrix m JOIN current_records USING (ma_so_sv, hoc_ky)
WHERE split = 'valid'
