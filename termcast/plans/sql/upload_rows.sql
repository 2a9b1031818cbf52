-- The requests in accepted uploads.
SELECT upload_id, row_no, fields, ma_so_sv, hoc_ky, credits IS NOT NULL AS credits_ok,
       coalesce(credits, 0) AS tc_dangky
FROM upload_fields
WHERE status = 'ok'
