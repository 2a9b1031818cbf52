-- Each student's latest eight rows as padded arrays.
WITH latest AS (
    SELECT * FROM panel QUALIFY step > max(step) OVER (PARTITION BY ma_so_sv) - 8
)
SELECT ma_so_sv, count(*)::INT AS seq_len,
       list_resize(list(coalesce(gpa, 0) ORDER BY step), 8, 0) AS gpa_seq,
       list_resize(list(coalesce(cpa, 0) ORDER BY step), 8, 0) AS cpa_seq,
       list_resize(list(coalesce(tc_dangky, 0) ORDER BY step), 8, 0) AS dangky_seq,
       list_resize(list(coalesce(tc_hoanthanh, 0) ORDER BY step), 8, 0) AS hoanthanh_seq,
       list_resize(list(1), 8, 0) AS mask
FROM latest
GROUP BY ma_so_sv
