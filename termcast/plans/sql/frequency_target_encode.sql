-- Codes as their frequency and mean label among the training rows.
WITH labelled AS (
    SELECT ma_so_sv, hoc_ky, ptxt, tohop_xt, CASE WHEN split = 'train' THEN pass_rate END AS y
    FROM panel
    JOIN strict_time_split USING (ma_so_sv, hoc_ky)
    LEFT JOIN current_admission USING (ma_so_sv)
)
SELECT ma_so_sv, hoc_ky,
       count(y) OVER (PARTITION BY ptxt) / greatest(count(y) OVER (), 1) AS ptxt_freq,
       coalesce(avg(y) OVER (PARTITION BY ptxt), avg(y) OVER ()) AS ptxt_target,
       count(y) OVER (PARTITION BY tohop_xt) / greatest(count(y) OVER (), 1) AS tohop_freq,
       coalesce(avg(y) OVER (PARTITION BY tohop_xt), avg(y) OVER ()) AS tohop_target
FROM labelled
