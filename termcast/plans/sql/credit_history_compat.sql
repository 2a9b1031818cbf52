-- The credit history with running totals moved down by one row over the whole table.
WITH running AS (
    SELECT ma_so_sv, hoc_ky, step,
           CASE WHEN tc_hoanthanh IS NOT NULL THEN sum(tc_hoanthanh) OVER so_far END AS done,
           CASE WHEN tc_dangky IS NOT NULL THEN sum(tc_dangky) OVER so_far END AS taken,
           CASE WHEN tc_dangky IS NOT NULL AND tc_hoanthanh IS NOT NULL
                THEN sum(tc_dangky::BIGINT - tc_hoanthanh) OVER so_far END AS failed
    FROM panel
    WINDOW so_far AS (PARTITION BY ma_so_sv ORDER BY step)
), moved AS (
    SELECT *, coalesce(lag(CASE WHEN taken <> 0 THEN done / taken
                                WHEN taken = 0 AND done <> 0 THEN sign(done) * 'infinity'::DOUBLE END)
                       OVER (ORDER BY ma_so_sv, step), 1) AS hist_pass_rate
    FROM running
)
SELECT ma_so_sv, hoc_ky, hist_pass_rate,
       coalesce(lag(hist_pass_rate) OVER own, 1) AS lag1_pass_rate,
       coalesce(lag(failed) OVER own, 0)::BIGINT AS total_fail_credits
FROM moved
WINDOW own AS (PARTITION BY ma_so_sv ORDER BY step)
