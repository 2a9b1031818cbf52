-- Missing and unusable values in each readable upload's expected columns.
WITH cells AS (
    SELECT upload_id, row_no, header,
           unnest(['MA_SO_SV', 'HOC_KY', 'TC_DANGKY']) AS column_name,
           unnest([ma_so_sv, hoc_ky, credits_text]) AS written,
           unnest([ma_so_sv, standard_label, credits::VARCHAR]) AS understood
    FROM upload_validation LEFT JOIN terms_of_upload_fields USING (upload_id)
    WHERE header IS NOT NULL
)
SELECT upload_id, column_name, list_contains(header, column_name) AS present,
       count(row_no) - count(written) AS n_missing, count(written) - count(understood) AS n_unparseable
FROM cells
GROUP BY ALL
