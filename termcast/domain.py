"""Column names and constants for the university dataset.

The registrar's Vietnamese column names are preserved from the source data:

    ma_so_sv         student id
    hoc_ky           term label, such as "HK1 2020-2021"
    gpa, cpa         term and cumulative grade point averages
    tc_dangky        credits registered
    tc_hoanthanh     credits completed
    nam_tuyensinh    admission year, which defines the cohort
    ptxt             admission method code
    tohop_xt         exam subject group code
    diem_trungtuyen  entrance score
    diem_chuan       cut-off score
"""

STUDENT_ID_COL = "ma_so_sv"
COHORT_COL = "nam_tuyensinh"

# Integer term key that sorts chronologically; see `termcast.functions.terms`.
TERM_COL = "term"

PANEL_KEY = (STUDENT_ID_COL, TERM_COL)
GRADE_COLS = ("gpa", "cpa")
CREDIT_COLS = ("tc_dangky", "tc_hoanthanh")
RESULT_COLS = ("cpa", "gpa", *CREDIT_COLS)
ADMISSION_CODE_COLS = ("ptxt", "tohop_xt")
ADMISSION_SCORE_COLS = ("diem_trungtuyen", "diem_chuan")
ADMISSION_COLS = (COHORT_COL, *ADMISSION_CODE_COLS, *ADMISSION_SCORE_COLS)

# Default terms for a run: the last completed regular term and the term to forecast.
HOLDOUT_TERM = "HK2 2023-2024"
SNAPSHOT_TERM = "HK2 2023-2024"
NEXT_TERM = "HK1 2024-2025"
LAST_TRAINING_COHORT = 2023

# Names of the saved production model and its candidate replacement.
LIVE_MODEL = "live"
CANDIDATE_MODEL = "candidate"

# Admission methods that have an indicator feature.
METHOD_CODES = ("1", "100", "200", "3", "402", "409", "5", "500")

# Average entrance exam score by admission year.
COHORT_EXAM_AVERAGE = {
    2015: 5.25,
    2016: 4.50,
    2017: 4.59,
    2018: 3.79,
    2019: 4.30,
    2020: 5.19,
    2021: 4.97,
    2022: 6.34,
    2023: 6.03,
    2024: 6.57,
    2025: 6.50,
}

# Cohorts that finished high school online, and university terms that were taught online.
ONLINE_COHORTS = (2020, 2021)
ONLINE_TERMS = (
    "HK1 2019-2020",
    "HK2 2019-2020",
    "HK1 2020-2021",
    "HK2 2020-2021",
    "HK1 2021-2022",
)

METHOD_FEATURES = tuple(f"ptxt_{code}" for code in METHOD_CODES)

# Input features of the pass-rate model. Feature vectors, attributions and tie-breaks follow this order.
FEATURES = (
    "tc_dangky",
    "so_nam_hoc",
    "covid_online_thpt",
    "covid_online_dh",
    "hist_avg_gpa",
    "hist_avg_tc_dangky",
    "hist_pass_rate",
    "hist_gpa_std",
    "total_fail_credits",
    "lag1_gpa",
    "lag2_gpa",
    "lag1_pass_rate",
    "trend_gpa",
    "load_ratio",
    "score_gap",
    "diem_trungtuyen",
    "diem_chuan",
    "nam_tuyensinh",
    *METHOD_FEATURES,
    "avg_score",
)

SEED = 42
