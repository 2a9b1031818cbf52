-- The past rate with weights that halve per step.
SELECT ma_so_sv, hoc_ky,
       sum(rate * pow(0.5, back)) / sum(pow(0.5, back)) FILTER (rate IS NOT NULL) AS weighted_rate,
       count(rate)::INT AS n_rates
FROM earlier_terms
GROUP BY ma_so_sv, hoc_ky
