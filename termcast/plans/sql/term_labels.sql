-- Each spelling of a term with its standard form and place in time.
SELECT hoc_ky, count(*) AS n_rows, standard_label, start_year, start_year + 1 AS end_year, term_no,
       2 * start_year + term_no - 1 AS term_ordinal,
       CASE WHEN term_no IS NOT NULL
            THEN dense_rank() OVER (ORDER BY start_year NULLS LAST, term_no) END::INT AS term_rank
FROM terms_of_academic_records
WHERE hoc_ky IS NOT NULL
GROUP BY hoc_ky, standard_label, start_year, term_no
