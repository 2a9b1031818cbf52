-- Requests, each with a snapshot_term, as model-ready rows.
WITH joined AS (
    SELECT r.request_id, r.ma_so_sv, f.hoc_ky IS NOT NULL AS in_snapshot,
           r.tc_dangky::DOUBLE AS tc_dangky, coalesce(f.so_nam_hoc, 0) + 1 AS so_nam_hoc,
           f.* EXCLUDE (ma_so_sv, hoc_ky, tc_dangky, so_nam_hoc)
    FROM $rows r
    LEFT JOIN stored_features f ON f.ma_so_sv = r.ma_so_sv AND f.hoc_ky = r.snapshot_term
)
SELECT request_id, ma_so_sv, in_snapshot, coalesce(COLUMNS(* EXCLUDE (request_id, ma_so_sv, in_snapshot)), 0)
FROM joined
