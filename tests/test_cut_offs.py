"""Test risk and evaluation jobs against hand-computed results, including ties and forecasts exactly at thresholds.

The stub model uses only the credit load: it predicts a rate of 0.8 up to 10 credits, 0.7 up to 12, 0.6 up to 14,
0.5 up to 16, and 0.4 above that. The load's attribution is therefore the rate minus 0.6. In the holdout term, the
predicted and actual rates are 0.8 and 0.8 for both A and D, 0.4 and 0.5 for B, and 0.5 and 0.25 for C.
"""

import pytest

from termcast.plans import (
    evaluation,
    explanations,
    features,
    forecasts,
    preparation,
    profiling,
)
from tests import samples
from tests.compare import approx_rows, collect_rows

LOAD_RATE_STEPS = [(10.0, 0.8), (12.0, 0.7), (14.0, 0.6), (16.0, 0.5)]
STEP_MODEL_NODES = [
    *(
        (n, "live", 0, 1.0, n, "TC_DANGKY", load, 10 + n, n + 1, None, 5 - n, 1.0)
        for n, (load, _) in enumerate(LOAD_RATE_STEPS)
    ),
    *(
        (10 + n, "live", 0, 1.0, n + 1, None, None, None, None, rate, 1, None)
        for n, (_, rate) in enumerate(LOAD_RATE_STEPS)
    ),
    (4, "live", 0, 1.0, 4, None, None, None, None, 0.4, 1, None),
    (20, "live", 1, 1.0, 0, None, None, None, None, 0.0, 5, None),
]
RESULT_ROWS = [
    ("A", "HK1 2023-2024", 10, 10),
    ("A", "HK2 2023-2024", 10, 8),
    ("B", "HK1 2023-2024", 10, 5),
    ("B", "HK2 2023-2024", 20, 10),
    ("C", "HK2 2023-2024", 16, 4),
    ("D", "HK2 2023-2024", 10, 8),
    ("E", "HK1 2021-2022", 10, 5),
    ("E", "HK2 2021-2022", 20, 15),
    ("E", "HK1 2022-2023", 30, 30),
    ("F", "HK1 2021-2022", 10, 0),
    ("F", "HK2 2021-2022", 10, 10),
]
ADMISSION_ROWS = [
    ("A", 2022, "1", 20.0),
    ("B", 2022, "1", 25.0),
    ("C", 2023, "1", 28.0),
    ("N", 2022, "5", None),
]
REQUEST_ROWS = [
    ("A", 10),
    ("B", 12),
    ("C", 14),
    ("N", 16),
    ("E", 26),
    ("E", 27),
    ("F", 10),
    (None, 20),
]


@pytest.fixture(scope="module")
def ladder(tmp_path_factory):
    tables = {
        "academic_records": samples.postings(
            *(
                (student, term, 2.0, 2.0, *credits)
                for student, term, *credits in RESULT_ROWS
            )
        ),
        "admission": samples.entries(
            *(
                (student, year, method, "A00", score, 20.0)
                for student, year, method, score in ADMISSION_ROWS
            )
        ),
        "forecast_requests": samples.requests(
            *((student, None, load) for student, load in REQUEST_ROWS)
        ),
        "model_nodes": STEP_MODEL_NODES,
    }
    return samples.write_tables(tmp_path_factory.mktemp("ladder"), tables)


def test_forecast_routing(spark, ladder):
    routed = forecasts.routed_forecast(spark, ladder)
    assert collect_rows(
        routed, "request_id", "source", "pred_tc_hoanthanh"
    ) == approx_rows(
        [
            (1, "model", 8),
            (2, "model", 8.4),
            (3, "naive", 3.5),
            (4, "fallback", 0.7 * 16),
            (5, "model", 10.4),
            (6, "model", 10.8),
            (7, "model", 8),
            (8, "fallback", 7.1 / 11 * 20),
        ]
    )


def test_forecast_blending_and_weight_sweep(spark, ladder):
    blended = collect_rows(
        forecasts.blend_forecasts(spark, ladder), "request_id", "pred_tc_hoanthanh"
    )
    assert blended == approx_rows(
        enumerate([8, 7.2, 5.95, 8, 18.2, 18.9, 9, 8], start=1)
    )
    errors = {
        pct: ((1 - pct / 100) ** 2 + (pct / 100) ** 2 + 4) ** 0.5
        for pct in range(0, 101, 10)
    }
    expected = [(pct, 4, error, pct == 50) for pct, error in errors.items()]
    assert collect_rows(evaluation.blend_weight_sweep(spark, ladder)) == approx_rows(
        expected
    )


def test_rate_equal_to_threshold_is_neither_flagged_nor_at_risk(spark, ladder):
    assert collect_rows(evaluation.risk_threshold_sweep(spark, ladder)) == [
        (50, 0, 1, 1, 2, 0, 0),
        *((pct, 2, 0, 0, 2, 1, 1) for pct in range(55, 81, 5)),
        *((pct, 4, 0, 0, 0, 1, 1) for pct in (85, 90, 95)),
    ]


def test_tree_without_improvement_is_not_best_iteration(spark, ladder):
    error = (0.0725 / 4) ** 0.5
    expected = [("live", 0, error, 0, False), ("live", 1, error, 0, True)]
    assert collect_rows(
        evaluation.staged_holdout_error(spark, ladder, patience=1)
    ) == approx_rows(expected)


def test_errors_by_segment(spark, ladder):
    segments = evaluation.error_by_segment(spark, ladder).filter(
        "dimension IN ('cohort', 'history')"
    )
    assert collect_rows(segments) == approx_rows(
        [
            ("cohort", None, 1, 0.8, 0, 0),
            ("cohort", "2022", 2, 0.65, -0.05, 0.1 / 2**0.5),
            ("cohort", "2023", 1, 0.25, 0.25, 0.25),
            ("history", "0", 2, 0.525, 0.125, 0.25 / 2**0.5),
            ("history", "1", 2, 0.65, -0.05, 0.1 / 2**0.5),
        ]
    )


def test_case_studies(spark, ladder):
    assert collect_rows(evaluation.case_studies(spark, ladder, k=2)) == approx_rows(
        [
            ("best", 1, "A", 10, 8, 8, "TC_DANGKY", 0.2),
            ("best", 2, "D", 10, 8, 8, "TC_DANGKY", 0.2),
            ("worst", 1, "C", 16, 4, 8, "TC_DANGKY", -0.1),
            ("worst", 2, "B", 20, 10, 8, "TC_DANGKY", -0.2),
        ]
    )


def test_backtest(spark, ladder):
    methods = ("last", "last3", "mean")
    assert collect_rows(evaluation.naive_backtest(spark, ladder)) == approx_rows(
        [
            ("HK1 2022-2023", "last", 1, 7.5, 0.25),
            *(("HK1 2022-2023", method, 1, 11.25, 0.375) for method in methods[1:]),
            *(("HK2 2021-2022", method, 2, 62.5**0.5, 2 / 3) for method in methods),
            *(("HK2 2023-2024", method, 2, 2**0.5, 0.125) for method in methods),
        ]
    )


def test_calibration(spark, ladder):
    expected = [
        (40, 1, 0.4, 0.5, 8, 10),
        (50, 1, 0.5, 0.25, 8, 4),
        (80, 2, 0.8, 0.8, 16, 16),
    ]
    assert collect_rows(evaluation.forecast_calibration(spark, ladder)) == approx_rows(
        expected
    )


def test_attribution_summary(spark, ladder):
    summary = explanations.attribution_summary(spark, ladder).filter("share_down > 0")
    assert collect_rows(summary) == approx_rows(
        [("TC_DANGKY", -0.2, 0.025, 0.2, 0.5, -1 / 24)]
    )


def test_feature_drift(spark, ladder):
    """The load is 10 in 7 of 11 training rows and 2 of 8 requests. Five requests have no snapshot and no load ratio."""
    drift = features.feature_drift(spark, ladder).filter("frame = 'snapshot'")
    stats_by_feature = {feature: stats for _, feature, *stats in drift.collect()}
    assert stats_by_feature["TC_DANGKY"] == pytest.approx(
        [11, 8, 156 / 11, 135 / 8, 7 / 11 - 2 / 8, 0]
    )
    assert stats_by_feature["LOAD_RATIO"][-1] == 5


def test_imputation_encoding_and_split_summary(spark, ladder):
    assert collect_rows(
        preparation.impute_by_cohort(spark, ladder), "ma_so_sv", "diem_trungtuyen"
    )[-1] == ("N", 22.5)
    assert collect_rows(preparation.label_encode(spark, ladder)) == [
        ("A", 0, 0),
        ("B", 0, 0),
        ("C", 0, 0),
        ("N", 1, 0),
    ]
    encoded = preparation.frequency_target_encode(spark, ladder).filter(
        "ma_so_sv IN ('C', 'D')"
    )
    assert collect_rows(encoded, "ptxt_freq", "ptxt_target") == approx_rows(
        [(2 / 7, 0.75), (5 / 7, 0.65)]
    )
    splits = collect_rows(
        preparation.split_summary(spark, ladder),
        "split",
        "n_rows",
        "n_students",
        "mean_pass_rate",
    )
    assert splits == approx_rows([("train", 7, 4, 4.75 / 7), ("valid", 4, 4, 2.35 / 4)])


def test_student_spans(spark, ladder):
    span = profiling.student_span(spark, ladder).filter("ma_so_sv = 'E'")
    assert collect_rows(span) == [("E", 3, "HK1 2021-2022", "HK1 2022-2023", 60, 50, 0)]
