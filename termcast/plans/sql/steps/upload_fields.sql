-- The data records of readable uploads, with the three expected fields and the credits as a number.
WITH padded AS (
    SELECT upload_id, row_no, status, header, [nullif(record[i + 1], '') FOR i IN range(len(header))] AS fields
    FROM upload_records JOIN upload_validation USING (upload_id)
    WHERE row_no > 0 AND header IS NOT NULL
)
SELECT upload_id, row_no, status, fields,
       fields[list_position(header, 'MA_SO_SV')] AS ma_so_sv,
       fields[list_position(header, 'HOC_KY')] AS hoc_ky,
       fields[list_position(header, 'TC_DANGKY')] AS credits_text,
       CASE WHEN regexp_full_match(credits_text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                 AND isfinite(try_cast(credits_text AS DOUBLE))
            THEN try_cast(credits_text AS DOUBLE) END AS credits
FROM padded
