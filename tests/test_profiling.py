"""Test profiling and preparation jobs against hand-computed results on a synthetic dataset.

A has five terms, one of them regraded and one after the holdout term. B's first term precedes their admission. C has
no admission record, and N and M have no academic records. Two records lack a student ID or a valid term.
"""

import math

import pytest

from termcast.plans import preparation, profiling
from tests import samples
from tests.compare import approx_rows, collect_rows

FIRST = "HK1 2022-2023"
SECOND = "HK2 2022-2023"
THIRD = "HK1 2023-2024"
HOLDOUT, SUMMER = "HK2 2023-2024", "HK3 2023-2024"

SAMPLE_TABLES = {
    "academic_records": samples.postings(
        ("A", FIRST, 1.0, 1.0, 10, 0),
        ("A", "2022-2023-1", 2.0, 2.0, 10, 10),
        ("A", SECOND, 2.0, samples.NAN, 10, 5),
        ("A", THIRD, 4.0, 4.0, 10, 10),
        ("A", HOLDOUT, 1.5, 3.0, 10, 10),
        ("A", SUMMER, 3.0, 3.0, 11, 11),
        ("B", SECOND, None, None, 20, 10),
        ("B", HOLDOUT, 0.0, 0.0, 20, 25),
        ("C", HOLDOUT, 4.5, None, 0, 0),
        ("", HOLDOUT, 2.0, 2.0, 10, 5),
        ("B", "hk1 2023-2024", 2.0, 1.0, 10, 5),
    ),
    "admission": samples.entries(
        ("A", 2021, "9", "Z99", 1.0, 1.0),
        ("A", 2022, "3", "A00", 24.0, 20.0),
        ("B", 2023, "100", None, 22.0, 22.0),
        ("M", 2023, "100", "A00", None, 21.0),
        ("N", 2024, "5", "B00", None, 25.0),
    ),
    "forecast_requests": samples.requests(
        ("A", None, 10),
        ("A", None, None),
        ("B", None, 12),
        ("N", None, 14),
        ("X", None, 16),
        (None, None, 18),
    ),
}


@pytest.fixture(scope="module")
def register(tmp_path_factory):
    return samples.write_tables(tmp_path_factory.mktemp("register"), SAMPLE_TABLES)


def test_column_profiles_count_raw_rows_and_treat_nan_as_missing(spark, register):
    profiles = {
        row[:2]: row[2:]
        for row in collect_rows(profiling.profile_tables(spark, register))
    }
    assert profiles["academic_records", "gpa"] == (11, 3, 5, 0.0, 4.0, 2.0)
    assert profiles["academic_records", "ma_so_sv"] == (11, 0, 4, None, None, None)
    assert profiles["admission", "admission_id"] == (5, 0, 5, None, None, None)
    assert profiles["forecast_requests", "tc_dangky"] == (6, 1, 5, 10.0, 18.0, 14.0)


def test_equivalent_term_labels_have_same_rank(spark, register):
    assert collect_rows(
        profiling.term_labels(spark, register),
        "hoc_ky",
        "n_rows",
        "term_ordinal",
        "term_rank",
    ) == [
        ("2022-2023-1", 1, 4044, 1),
        (FIRST, 1, 4044, 1),
        (THIRD, 1, 4046, 3),
        (SECOND, 2, 4045, 2),
        (HOLDOUT, 4, 4047, 4),
        (SUMMER, 1, 4048, 5),
        ("hk1 2023-2024", 1, None, None),
    ]


def test_term_counts_deduplicate_regrades_and_include_new_students(spark, register):
    assert collect_rows(profiling.terms_per_student(spark, register)) == approx_rows(
        [(0, 2, 0.4, 0.4), (1, 1, 0.2, 0.6), (2, 1, 0.2, 0.8), (5, 1, 0.2, 1.0)]
    )


def test_quartiles_are_interpolated(spark, register):
    stats = {
        row[:2]: row[2:]
        for row in collect_rows(profiling.credit_distribution(spark, register))
    }
    assert stats[HOLDOUT, "tc_dangky"] == pytest.approx(
        (3, 0, 10, 10, 0, 5, 10, 15, 20)
    )
    assert stats[HOLDOUT, "gpa"] == pytest.approx(
        (2, 1, 1.5, math.sqrt(4.5), 0, 0.75, 1.5, 2.25, 3)
    )
    assert stats[SECOND, "cpa"] == (1, 1, 2.0, None, 2.0, 2.0, 2.0, 2.0, 2.0)
    assert stats[SECOND, "gpa"] == (0, 2, *[None] * 7)


def test_load_at_iqr_bound_is_not_an_outlier(spark, tmp_path):
    """In both terms Q1 is 12 and Q3 is 16, so the 1.5 * IQR bounds are 6 and 22."""
    loads_by_term = {FIRST: (6, 12, 14, 16, 22), SECOND: (5, 12, 14, 16, 23)}
    rows = [
        (student, term, 2.0, 2.0, load, 0)
        for term, loads in loads_by_term.items()
        for student, load in zip("ABCDE", loads)
    ]
    data_dir = samples.write_tables(
        tmp_path, {"academic_records": samples.postings(*rows)}
    )
    assert collect_rows(profiling.credit_outliers(spark, data_dir)) == [
        ("A", SECOND, 5, True, False),
        ("E", SECOND, 23, True, False),
    ]


def test_any_deviation_from_constant_load_history_is_an_outlier(spark, register):
    assert collect_rows(profiling.credit_outliers(spark, register)) == [
        ("A", SUMMER, 11, False, True)
    ]


def test_boundary_values_raise_no_quality_flags(spark, register):
    flagged = profiling.quality_flags(spark, register).collect()
    assert {
        row[:2]: {name for name, value in row.asDict().items() if value is True}
        for row in flagged
    } == {
        ("A", SECOND): {"missing_grade"},
        ("A", HOLDOUT): {"cpa_conflict"},
        ("B", SECOND): {"missing_grade", "before_admission"},
        ("B", HOLDOUT): {"over_completed", "rate_conflict"},
        ("C", HOLDOUT): {"bad_credits", "missing_grade", "grade_out_of_range"},
    }


def test_key_integrity_reports_duplicate_and_unmatched_join_keys(spark, register):
    assert collect_rows(profiling.key_integrity(spark, register)) == [
        ("", 1, 0, 0, 0, 1, True, False, False, True),
        ("A", 6, 5, 2, 2, 12, True, True, True, False),
        ("B", 3, 2, 1, 1, 3, True, False, False, False),
        ("C", 1, 1, 0, 0, 1, False, False, False, True),
        ("X", 0, 0, 0, 1, 0, False, False, False, True),
    ]


def test_each_request_gets_first_matching_coverage_category(spark, register):
    assert collect_rows(
        profiling.snapshot_coverage(spark, register, snapshot_term=THIRD)
    ) == approx_rows(
        [
            ("admitted_only", 1, 1, 14, 1 / 6),
            ("in_snapshot", 2, 1, 10, 2 / 6),
            ("no_id", 1, 0, 18, 1 / 6),
            ("other_terms", 1, 1, 12, 1 / 6),
            ("unknown", 1, 1, 16, 1 / 6),
        ]
    )


def test_scores_are_imputed_within_cohort_only(spark, register):
    assert collect_rows(
        preparation.impute_by_cohort(spark, register),
        "ma_so_sv",
        "diem_trungtuyen",
        "score_filled",
    ) == [
        ("A", 24.0, False),
        ("B", 22.0, False),
        ("M", 22.0, True),
        ("N", None, False),
    ]


def test_grades_are_forward_filled_and_never_backfilled(spark, register):
    filled = preparation.forward_fill(spark, register).filter("gpa_source != 'own'")
    assert collect_rows(filled, "ma_so_sv", "hoc_ky", "gpa", "gpa_source") == [
        ("A", SECOND, 2.0, "carried"),
        ("B", SECOND, 0.0, "cohort"),
        ("C", HOLDOUT, None, "none"),
    ]


def test_categories_sort_as_strings_and_unseen_ones_one_hot_encode_to_zeros(
    spark, register
):
    assert collect_rows(preparation.label_encode(spark, register)) == [
        ("A", 1, 0),
        ("B", 0, None),
        ("M", 0, 0),
        ("N", 2, 1),
    ]
    assert collect_rows(preparation.one_hot_fitted(spark, register)) == [
        ("A", [0, 1, 0], [1, 0]),
        ("B", [1, 0, 0], [0, 1]),
        ("M", [1, 0, 0], [1, 0]),
        ("N", [0, 0, 0], [0, 0]),
    ]


def test_encodings_are_fitted_on_training_rows_only(spark, register):
    holdout_df = (
        preparation.frequency_target_encode(spark, register)
        .filter(f"hoc_ky = '{HOLDOUT}'")
        .drop("hoc_ky")
    )
    assert collect_rows(holdout_df) == approx_rows(
        [
            ("A", 0.75, 2.5 / 3, 0.75, 2.5 / 3),
            ("B", 0.25, 0.5, 0.25, 0.5),
            ("C", 0.0, 0.75, 0.25, 0.5),
        ]
    )


def test_scaler_is_fitted_on_training_rows_only(spark, register):
    """The four training rows have loads 10, 10, 10 and 20, non-missing grades 2 and 4, and score gaps 4, 4, 4 and 0."""
    holdout_df = preparation.standard_scale(spark, register).filter(
        f"hoc_ky = '{HOLDOUT}' AND ma_so_sv != 'C'"
    )
    sqrt3 = math.sqrt(3)
    assert collect_rows(
        holdout_df, "ma_so_sv", "z_gpa", "z_tc_dangky", "z_score_gap", "log_credits"
    ) == approx_rows(
        [
            ("A", 0.0, -1 / sqrt3, 1 / sqrt3, math.log(11)),
            ("B", -3.0, sqrt3, -sqrt3, math.log(26)),
        ]
    )


def test_only_strict_split_excludes_terms_after_holdout(spark, register):
    assert collect_rows(preparation.split_summary(spark, register)) == approx_rows(
        [("train", HOLDOUT, 5, 2, 4, 1, 0.8), ("valid", HOLDOUT, 3, 3, 1, 0, 0.75)]
    )
    splits = dict(
        collect_rows(
            preparation.strict_time_split(spark, register), "record_id", "split"
        )
    )
    assert splits == {
        **dict.fromkeys((2, 3, 4, 7), "train"),
        **dict.fromkeys((5, 8, 9), "valid"),
        6: "unused",
    }


def test_rolling_origin_folds_use_expanding_training_window(spark, register):
    fold_sizes = (
        preparation.rolling_origin_folds(spark, register)
        .groupBy("fold", "valid_term")
        .pivot("split")
        .count()
    )
    assert collect_rows(fold_sizes) == [
        (1, SECOND, 1, 2),
        (2, THIRD, 3, 1),
        (3, HOLDOUT, 4, 3),
    ]


def test_sequences_keep_latest_terms_and_are_right_padded(spark, register):
    assert collect_rows(
        preparation.padded_sequences(spark, register, length=3),
        "ma_so_sv",
        "gpa_seq",
        "mask",
    ) == [
        ("A", [4.0, 3.0, 3.0], [1, 1, 1]),
        ("B", [0.0, 0.0, 0.0], [1, 1, 0]),
        ("C", [0.0, 0.0, 0.0], [1, 0, 0]),
    ]
