"""Check that approximate jobs stay within their stated error bounds of the exact results."""

import pandas as pd
import pytest

from termcast.models.scoring import with_attributions
from termcast.operators.importance import (
    estimate_mean_abs_attributions,
    mean_abs_attributions,
)
from termcast.plans import explanations, preparation, profiling
from termcast.plans.dataset import Dataset
from tests.compare import collect_rows, query_to_pandas


def assert_near_quantile(estimate: float, values: pd.Series, p: float):
    values = values.dropna()
    if values.empty:
        assert pd.isna(estimate)
    else:
        assert values.min() <= estimate <= values.max()
        assert (values < estimate).mean() <= p + 0.01 and (
            values <= estimate
        ).mean() >= p - 0.01


@pytest.mark.parametrize("data", ["odd_data", "medium_data"])
def test_approx_term_profile_is_within_error_bounds(spark, request, data):
    data_dir = request.getfixturevalue(data)
    raw = query_to_pandas("terms_of_academic_records", data_dir).dropna(
        subset=["ma_so_sv", "standard_label"]
    )
    raw = raw[raw.ma_so_sv != ""].assign(
        gpa=lambda df: df.gpa.where(df.gpa.abs() < float("inf"))
    )
    records_by_period = dict(
        [
            ("all", raw),
            *raw.groupby("standard_label"),
            *raw.groupby(raw.standard_label.str[4:]),
        ]
    )
    profiles = profiling.approx_term_profile(spark, data_dir).collect()
    assert sorted(row.period for row in profiles) == sorted(records_by_period)
    for row in profiles:
        records = records_by_period[row.period]
        assert row.n_rows == len(records)
        assert row.approx_students == pytest.approx(
            records.ma_so_sv.nunique(), rel=0.05, abs=2
        )
        for estimate, p in ((row.gpa_p10, 0.1), (row.gpa_p50, 0.5), (row.gpa_p90, 0.9)):
            assert_near_quantile(estimate, records.gpa, p)


def test_approx_cohort_medians_are_within_error_bounds(spark, odd_data):
    students = query_to_pandas("current_admission", odd_data)
    records = query_to_pandas("current_records", odd_data).merge(
        students, on="ma_so_sv"
    )
    medians = preparation.approx_cohort_medians(spark, odd_data).collect()
    assert len(medians) == 4 * students.nam_tuyensinh.nunique()
    for row in medians:
        source_df = records if row.measure in ("gpa", "cpa") else students
        values = source_df[source_df.nam_tuyensinh == row.nam_tuyensinh][row.measure]
        assert (row.n_values, row.n_missing) == (values.count(), values.isna().sum())
        assert_near_quantile(row.fill_value, values, 0.5)


def test_imputes_scores_with_cohort_mean(spark, odd_data):
    students = query_to_pandas("current_admission", odd_data).set_index("ma_so_sv")
    expected = students.diem_chuan.fillna(
        students.groupby("nam_tuyensinh").diem_chuan.transform("mean")
    )
    imputed = (
        preparation.impute_by_cohort(spark, odd_data, statistic="mean")
        .toPandas()
        .set_index("ma_so_sv")
    )
    assert imputed.diem_chuan.to_dict() == pytest.approx(
        expected.to_dict(), nan_ok=True
    )


@pytest.fixture(scope="module")
def exact_sizes(small_data):
    attributions = query_to_pandas("attributions_of_training_matrix", small_data)
    return (
        attributions.attribution.abs()
        .groupby(attributions.feature)
        .agg(["mean", "count"])
    )


def test_sampled_importance_is_within_error_bounds(spark, medium_data):
    dataset = Dataset(spark, medium_data)
    exact = mean_abs_attributions(
        with_attributions(dataset.features, dataset.model("live"))
    )
    exact = dict(collect_rows(exact, "feature", "mean_abs"))
    for row in explanations.approx_global_importance(spark, medium_data).collect():
        assert row.n_explained < 0.7 * row.n_rows
        assert (
            abs(row.mean_abs - exact[row.feature]) <= 0.05 * exact[row.feature] + 0.0002
        )
