"""Test invariants of the student-term panel and its features."""

import random

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from termcast.domain import FEATURES, PANEL_KEY
from termcast.functions.terms import format_term
from termcast.operators import history
from termcast.operators.direct_features import (
    DIRECT_NUMERIC_COLS,
    DIRECT_VECTOR_COLS,
    DirectFeatures,
)
from termcast.operators.features import build_features
from termcast.operators.legacy_history import with_legacy_credit_history
from termcast.operators.panel import build_panel, select_with_term_label
from termcast.operators.requests import with_fresh_features, with_snapshot_features
from termcast.operators.splits import select_fold_terms
from termcast.plans.dataset import Dataset
from termcast.sources.schemas import RECORDS
from termcast.sources.scratch import create_small_df
from tests import samples
from tests.compare import approx_rows, collect_rows


@pytest.fixture(scope="module")
def data(spark, odd_data):
    return Dataset(spark, odd_data)


def make_student_panel(spark, results):
    """Build a single-student panel from (gpa, registered, completed) tuples for consecutive terms."""
    terms = [format_term(10 * (1000 + i // 2) + 1 + i % 2) for i in range(len(results))]
    rows = samples.postings(
        *(("a", term, None, *result) for term, result in zip(terms, results))
    )
    return build_panel(samples.make_df(spark, RECORDS, rows))


def collect_in_term_order(panel, column):
    return [value for _, value in collect_rows(panel, "term", column)]


def test_features_do_not_leak_current_or_future_results(data):
    at_or_after_cutoff = F.col("term") >= 20221
    perturbed = data.panel.withColumns(
        {
            name: F.when(at_or_after_cutoff, 1).otherwise(F.col(name))
            for name in ("gpa", "cpa", "tc_hoanthanh")
        }
    )
    before, after = (
        build_features(panel, data.students).filter("term <= 20221")
        for panel in (data.panel, perturbed)
    )
    assert collect_rows(after, *PANEL_KEY, *FEATURES) == collect_rows(
        before, *PANEL_KEY, *FEATURES
    )


def test_features_are_invariant_to_other_students_row_order_and_duplicates(data):
    in_subset = F.col("ma_so_sv") > "8"
    subset = data.records.filter(in_subset)
    subset_features = build_features(
        build_panel(subset.union(subset).repartition(5)), data.students
    )
    assert collect_rows(subset_features) == [
        row for row in collect_rows(data.features) if row[0] > "8"
    ]


def test_past_term_request_gets_point_in_time_features(data):
    replayed = with_fresh_features(
        select_with_term_label(data.panel, "tc_dangky"), data.panel, data.students
    )
    assert collect_rows(replayed, *PANEL_KEY, *FEATURES) == collect_rows(
        data.features, *PANEL_KEY, *FEATURES
    )


def test_next_term_direct_features_match_appended_future_row(data):
    direct = DirectFeatures.fit(data.students)
    future_df = data.panel.select("ma_so_sv", F.lit(99981).alias("term")).distinct()
    expected = direct.of_terms(
        data.panel.unionByName(future_df, allowMissingColumns=True)
    ).filter("term = 99981")
    columns = ["ma_so_sv", *DIRECT_NUMERIC_COLS[1:]]
    assert collect_rows(direct.of_next_term(data.panel), *columns) == collect_rows(
        expected, *columns
    )


def test_sparse_one_hot_vectors_match_dense_arrays(data):
    direct = DirectFeatures.fit(data.students)
    sparse = direct.with_vectors(data.students, sparse=True)
    as_arrays = sparse.select(
        "ma_so_sv", *(vector_to_array(sparse[name]) for name in DIRECT_VECTOR_COLS)
    )
    assert collect_rows(as_arrays) == collect_rows(
        direct.with_vectors(data.students), "ma_so_sv", *DIRECT_VECTOR_COLS
    )


def test_null_grade_is_skipped_by_mean_but_not_by_lag(spark):
    panel = make_student_panel(
        spark, [(3.0, 1, 1), (None, 1, 1), (2.0, 1, 1)]
    ).withColumns(history.grade_history())
    assert collect_rows(panel, "term", "lag1_gpa", "hist_avg_gpa", "trend_gpa")[-1][
        1:
    ] == (0, 3, -3)


def test_legacy_totals_reset_after_null(spark):
    panel = make_student_panel(
        spark, [(2.0, 0, -2), (2.0, None, 5), (2.0, 10, 7), (2.0, 10, 9)]
    )
    legacy = with_legacy_credit_history(panel)
    assert collect_in_term_order(
        panel.withColumns(history.credit_history()), "total_fail_credits"
    ) == [0, 2, 2, 5]
    assert collect_in_term_order(legacy, "total_fail_credits") == [0, 2, 0, 5]
    assert collect_in_term_order(legacy, "hist_pass_rate") == [1, -samples.INF, 1, 1]


def test_recency_weights_are_numerically_stable_over_long_history(spark):
    rng = random.Random(2)
    completed = [rng.randint(0, 10) for _ in range(1200)]
    panel = make_student_panel(
        spark,
        [(None, 10, credits) for credits in completed] + [(None, None, None)] * 1200,
    )
    weights = [0.5**lag for lag in range(len(completed), 0, -1)]
    expected = sum(
        weight * credits / 10 for weight, credits in zip(weights, completed)
    ) / sum(weights)
    actual = collect_in_term_order(
        panel.withColumns(history.recency_weighted_rate()), "weighted_rate"
    )
    assert actual[1200:] == pytest.approx([expected] * 1200)


def test_history_supports_custom_partition_and_order_columns(spark):
    df = create_small_df(
        spark,
        [("x", 2, 4.0), ("x", 1, 2.0), ("y", 1, 9.0)],
        "course string, week int, gpa double",
    )
    history_cols = history.grade_history(
        history.HistoryWindow("course", "week", includes_own_row=True)
    )
    assert collect_rows(
        df.withColumns(history_cols), "course", "week", "hist_avg_gpa", "lag2_gpa"
    ) == [
        ("x", 1, 2, 0),
        ("x", 2, 3, 2),
        ("y", 1, 9, 0),
    ]


@pytest.mark.parametrize(
    ("preferred", "chosen"),
    [
        ("HK1 2022-2023", 20221),
        ("HK2 2022-2023", 20222),
        ("HK1 2030-2031", 20223),
        ("?", 20223),
    ],
)
def test_preferred_term_falls_back_to_latest(spark, tmp_path, preferred, chosen):
    student_terms = [
        ("a", "HK1 2022-2023"),
        ("a", "2022-2023-2"),
        ("a", "HK3 2022-2023"),
        ("", "HK1 2030-2031"),
    ]
    records = samples.postings(*((*keys, 2.0, 2.0, 1, 1) for keys in student_terms))
    assert (
        Dataset(spark, samples.write_tables(tmp_path, {RECORDS.name: records})).term(
            preferred
        )
        == chosen
    )


def test_folds_skip_summer_terms_and_first_term():
    assert select_fold_terms([20201, 20202, 20203, 20211]) == [20202, 20211]
    assert select_fold_terms([20203, 20211, 20212], folds=1) == [20212]


def test_request_columns_pass_through_without_overwriting_features(
    spark, worked_example
):
    features = Dataset(spark, worked_example).features
    ddl = "ma_so_sv string, tc_dangky int, lag1_gpa double, note string"
    requests_df = create_small_df(spark, [("SV1", 18, 0.1, "x")] * 2, ddl)
    result = with_snapshot_features(requests_df, features, 20232)
    assert collect_rows(result, "lag1_gpa", "note") == approx_rows([(4, "x"), (4, "x")])
    with pytest.raises(ValueError, match="tc_dangky"):
        with_snapshot_features(requests_df.drop("tc_dangky"), features, 20232)
