-- For model-ready rows, the lines on their top_k largest attributions, for every top_k.
SELECT row_key, rank_no AS top_k,
       string_agg(
           printf('%s ảnh hưởng %s %.6f', feature, CASE WHEN is_up THEN 'tăng' ELSE 'giảm' END, abs(attribution)),
           chr(10)) OVER (PARTITION BY row_key ORDER BY rank_no) AS feature_lines,
       'Sự ảnh hưởng của các đặc trưng dữ liệu đến kết quả dự đoán như sau:' || chr(10)
           || 'TC_DANGKY = %g là hệ số nhân để quy đổi PASS_RATE → số tín chỉ hoàn thành.' || chr(10) AS opening
FROM attributions_of_$rows
WHERE rank_no <= 20
