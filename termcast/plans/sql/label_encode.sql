-- Codes as their positions in sorted order.
SELECT ma_so_sv,
       CASE WHEN ptxt IS NOT NULL THEN dense_rank() OVER (ORDER BY ptxt NULLS LAST) - 1 END::INT AS ptxt_index,
       CASE WHEN tohop_xt IS NOT NULL
            THEN dense_rank() OVER (ORDER BY tohop_xt NULLS LAST) - 1 END::INT AS tohop_index
FROM current_admission
