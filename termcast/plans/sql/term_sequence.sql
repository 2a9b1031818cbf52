-- Each term's number and the breaks before it.
WITH timed AS (SELECT *, 2 * start_year + term_no - 1 AS term_ordinal FROM panel)
SELECT ma_so_sv, hoc_ky, step AS term_index, step - 1 AS n_previous, step = 1 AS is_new, term_ordinal,
       term_ordinal - lag(term_ordinal) OVER own AS term_gap,
       term_ordinal - first_value(term_ordinal) OVER own AS term_offset
FROM timed
WINDOW own AS (PARTITION BY ma_so_sv ORDER BY step)
