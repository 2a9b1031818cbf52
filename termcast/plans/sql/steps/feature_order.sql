-- The 27 features with their position, from 1.
WITH listed AS (
    SELECT ['TC_DANGKY', 'SO_NAM_HOC', 'COVID_ONLINE_THPT', 'COVID_ONLINE_DH', 'HIST_AVG_GPA',
            'HIST_AVG_TC_DANGKY', 'HIST_PASS_RATE', 'HIST_GPA_STD', 'TOTAL_FAIL_CREDITS', 'LAG1_GPA', 'LAG2_GPA',
            'LAG1_PASS_RATE', 'TREND_GPA', 'LOAD_RATIO', 'SCORE_GAP', 'DIEM_TRUNGTUYEN', 'DIEM_CHUAN',
            'NAM_TUYENSINH', 'PTXT_1', 'PTXT_100', 'PTXT_200', 'PTXT_3', 'PTXT_402', 'PTXT_409', 'PTXT_5',
            'PTXT_500', 'AVG_SCORE'] AS names
)
SELECT unnest(names) AS feature, generate_subscripts(names, 1) AS place FROM listed
