-- The distribution of history lengths.
WITH lengths AS (
    SELECT count(hoc_ky)::INT AS n_terms
    FROM current_records FULL JOIN current_admission USING (ma_so_sv)
    GROUP BY ma_so_sv
)
SELECT n_terms, count(*) AS n_students,
       count(*) / sum(count(*)) OVER () AS share,
       sum(count(*)) OVER (ORDER BY n_terms) / sum(count(*)) OVER () AS cumulative_share
FROM lengths
GROUP BY n_terms
