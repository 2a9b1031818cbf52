-- The holdout term and the rest, by size and mean label.
SELECT CASE WHEN p.hoc_ky = v.hoc_ky THEN 'valid' ELSE 'train' END AS split, v.hoc_ky AS valid_term,
       count(*) AS n_rows, count(DISTINCT ma_so_sv) AS n_students, count(DISTINCT p.hoc_ky) AS n_terms,
       count(*) FILTER ([p.start_year, p.term_no] > [v.start_year, v.term_no]) AS n_later,
       avg(pass_rate) AS mean_pass_rate
FROM panel p
JOIN chosen_term v ON true
GROUP BY ALL
