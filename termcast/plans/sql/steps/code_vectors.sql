-- Rows that have a student, with indicator vectors of that student's admission codes.
WITH known AS (
    SELECT coalesce(list_sort(list_distinct(list(ptxt))), []) || [NULL] AS methods,
           coalesce(list_sort(list_distinct(list(tohop_xt))), []) || [NULL] AS subjects
    FROM current_admission
    WHERE nam_tuyensinh <= 2023
)
SELECT own.*,
       [(code IS NOT DISTINCT FROM a.ptxt)::INT FOR code IN methods] AS ptxt_vector,
       [(code IS NOT DISTINCT FROM a.tohop_xt)::INT FOR code IN subjects] AS tohop_vector
FROM $rows own
LEFT JOIN current_admission a USING (ma_so_sv), known
