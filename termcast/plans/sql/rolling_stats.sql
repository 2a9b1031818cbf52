-- Form over the last one, two and three rows.
SELECT ma_so_sv, hoc_ky,
       avg(gpa) FILTER (back <= 1) AS gpa_mean_1,
       avg(gpa) FILTER (back <= 2) AS gpa_mean_2,
       avg(gpa) FILTER (back <= 3) AS gpa_mean_3,
       stddev_samp(gpa) FILTER (back <= 2) AS gpa_std_2,
       stddev_samp(gpa) FILTER (back <= 3) AS gpa_std_3,
       avg(rate) FILTER (back <= 2) AS rate_mean_2,
       avg(rate) FILTER (back <= 3) AS rate_mean_3
FROM earlier_terms
GROUP BY ma_so_sv, hoc_ky
