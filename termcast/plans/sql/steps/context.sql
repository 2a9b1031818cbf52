-- Rows that have a student and a term, with the features from admission and the calendar.
SELECT own.*, nam_tuyensinh, tohop_xt, diem_trungtuyen, diem_chuan,
       start_year + 1 - nam_tuyensinh AS so_nam_hoc,
       diem_trungtuyen - diem_chuan AS score_gap,
       ((ptxt = '1') IS TRUE)::DOUBLE AS ptxt_1,
       ((ptxt = '100') IS TRUE)::DOUBLE AS ptxt_100,
       ((ptxt = '200') IS TRUE)::DOUBLE AS ptxt_200,
       ((ptxt = '3') IS TRUE)::DOUBLE AS ptxt_3,
       ((ptxt = '402') IS TRUE)::DOUBLE AS ptxt_402,
       ((ptxt = '409') IS TRUE)::DOUBLE AS ptxt_409,
       ((ptxt = '5') IS TRUE)::DOUBLE AS ptxt_5,
       ((ptxt = '500') IS TRUE)::DOUBLE AS ptxt_500,
       -- The average exam scores of the admission years 2015 to 2025.
       CASE WHEN nam_tuyensinh BETWEEN 2015 AND 2025
            THEN [5.25, 4.50, 4.59, 3.79, 4.30, 5.19, 4.97, 6.34, 6.03, 6.57, 6.50][nam_tuyensinh - 2014]
       END::DOUBLE AS avg_score,
       ((nam_tuyensinh IN (2020, 2021)) IS TRUE)::INT AS covid_online_thpt,
       (start_year IN (2019, 2020) AND term_no <= 2 OR start_year = 2021 AND term_no = 1)::INT AS covid_online_dh
FROM $rows own
LEFT JOIN current_admission USING (ma_so_sv)
