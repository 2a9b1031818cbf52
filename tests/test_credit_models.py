"""Test the completed-credit models for holdout accuracy and against NumPy on the collected rows."""

import json
from dataclasses import replace

import numpy as np
import pytest

from termcast.models import linear
from termcast.models.recurrent import (
    RecurrentNet,
    fit_recurrent,
    with_recurrent_forecast,
)
from termcast.operators.sequences import with_prior_sequences
from termcast.plans import credit_models
from termcast.plans.credit_models import LINEAR_FEATURES
from termcast.sources.scratch import materialize, create_small_df
from tests.compare import read_csv_export, rmse, query_to_pandas


@pytest.fixture(scope="module")
def sides(medium_data):
    records = query_to_pandas("current_records", medium_data).merge(
        query_to_pandas("strict_time_split", medium_data)
    )
    records = records.dropna(subset="tc_hoanthanh")
    return records.query("split == 'train'"), records.query("split == 'valid'")


def join_registered_credits(predictions, valid):
    """Assert that the predictions cover exactly the validation rows, then add registered credits as `load`."""
    assert sorted(predictions.ma_so_sv) == sorted(valid.ma_so_sv)
    return predictions.assign(
        load=predictions.ma_so_sv.map(
            valid.set_index("ma_so_sv").tc_dangky.fillna(0).clip(lower=0)
        )
    )


def assert_beats_mean_baseline(predictions, splits):
    train, valid = splits
    predictions = join_registered_credits(predictions, valid)
    assert predictions.pred_tc_hoanthanh.between(0, predictions.load).all()
    inliers = predictions[predictions.load.between(1, 40)]
    baseline_rmse = rmse(inliers.tc_hoanthanh, train.tc_hoanthanh.mean())
    assert rmse(inliers.tc_hoanthanh, inliers.pred_tc_hoanthanh) < 0.85 * baseline_rmse


def test_direct_model_beats_baseline_and_reports_rmse(
    spark, medium_data, sides, tmp_path
):
    predictions = credit_models.direct_credit_model(
        spark, medium_data, str(tmp_path), max_trees=3
    ).toPandas()
    assert_beats_mean_baseline(predictions, sides)
    metrics = json.loads((tmp_path / "holdout_metrics.json").read_text())
    assert metrics["rmse"] == pytest.approx(
        rmse(predictions.tc_hoanthanh, predictions.pred_tc_hoanthanh)
    )


def test_direct_submission_falls_back_for_new_students(spark, small_data, tmp_path):
    predictions = credit_models.direct_credit_submission(
        spark, small_data, str(tmp_path), max_trees=2
    ).toPandas()
    predictions = predictions.merge(
        query_to_pandas("asof_features", small_data)[["request_id", "tc_dangky"]],
        how="outer",
    )
    assert predictions.pred_tc_hoanthanh.between(
        0, predictions.tc_dangky.clip(lower=0)
    ).all()
    fallback = (
        predictions.query("source == 'fallback'")
        .set_index("request_id")
        .pred_tc_hoanthanh
    )
    expected = (
        query_to_pandas("cold_start_fallback", small_data)
        .set_index("request_id")
        .pred_tc_hoanthanh
    )
    assert fallback.to_dict() == pytest.approx(expected.to_dict())

    modelled = predictions.query("source == 'model' and 1 <= tc_dangky <= 40")
    mean_gpa = modelled.ma_so_sv.map(
        query_to_pandas("current_records", small_data).groupby("ma_so_sv").gpa.mean()
    )
    assert (
        modelled.pred_tc_hoanthanh.corr(modelled.tc_dangky) > 0.3
        and modelled.pred_tc_hoanthanh.corr(mean_gpa) > 0.3
    )
    csv_rows = read_csv_export(tmp_path / "submission.csv")
    assert len(csv_rows) == len(predictions) and list(csv_rows[0]) == [
        "MA_SO_SV",
        "PRED_TC_HOANTHANH",
    ]


def test_model_comparison_selects_lowest_rmse(spark, medium_data, sides):
    by_model = dict(
        list(
            credit_models.compare_models(spark, medium_data, max_trees=3)
            .toPandas()
            .groupby("model_kind")
        )
    )
    assert set(by_model) == {"linear", "forest", "boosted"}
    best_rmse = min(predictions.rmse.max() for predictions in by_model.values())
    for predictions in by_model.values():
        assert_beats_mean_baseline(predictions, sides)
        assert predictions.rmse.to_numpy() == pytest.approx(
            rmse(predictions.tc_hoanthanh, predictions.pred_tc_hoanthanh)
        )
        assert (predictions.is_best == (predictions.rmse == best_rmse)).all()


def test_grid_search_selects_lowest_rmse(spark, medium_data, sides):
    train, valid = sides
    results = credit_models.grid_search(spark, medium_data, max_trees=2).toPandas()
    assert (
        len(results.drop_duplicates(["max_depth", "min_leaf_rows", "feature_pct"])) == 8
    )
    assert set(zip(results.n_train, results.n_valid)) == {(len(train), len(valid))}
    assert results.baseline_rmse.to_numpy() == pytest.approx(
        rmse(valid.tc_hoanthanh, train.tc_hoanthanh.mean())
    )
    assert (results.rmse < 0.9 * results.baseline_rmse).all()
    assert results.rmse[results.is_best].tolist() == [results.rmse.min()]


def test_prediction_intervals_are_ordered_and_cover_actuals(spark, medium_data, sides):
    train, valid = sides
    intervals = join_registered_credits(
        credit_models.credit_intervals(spark, medium_data).toPandas(), valid
    )
    assert intervals.eval(
        "0 <= credits_p10 <= credits_p50 <= credits_p90 <= load"
    ).all()
    inliers = intervals[intervals.load.between(1, 40)]
    assert (
        inliers.tc_hoanthanh.between(
            inliers.credits_p10 - 0.5, inliers.credits_p90 + 0.5
        ).mean()
        > 0.75
    )

    def pinball_loss(predict_percentile):
        residuals = {
            p: inliers.tc_hoanthanh - predict_percentile(p) for p in (10, 50, 90)
        }
        return sum(
            np.maximum(p * residual, (p - 100) * residual).mean()
            for p, residual in residuals.items()
        )

    assert pinball_loss(lambda p: inliers[f"credits_p{p}"]) < 0.8 * pinball_loss(
        lambda p: train.tc_hoanthanh.quantile(p / 100)
    )


@pytest.fixture(scope="module")
def design(small_data):
    df = query_to_pandas("direct_feature_table", small_data).merge(
        query_to_pandas("trend_slope", small_data)
    )
    df = df.query("split == 'train'").dropna(subset="tc_hoanthanh")
    raw = df[list(LINEAR_FEATURES)]
    return (
        raw,
        ((raw - raw.mean()) / raw.std(ddof=0)).assign(intercept=1.0),
        df.tc_hoanthanh.to_numpy(),
    )


def test_least_squares_matches_numpy(spark, small_data, design):
    raw, x, y = design
    result = (
        credit_models.linear_credit_model(spark, small_data)
        .toPandas()
        .set_index("feature")
        .loc[x.columns]
    )
    assert result.coefficient.to_numpy() == pytest.approx(
        np.linalg.lstsq(x, y)[0], abs=1e-8
    )
    assert result.feature_std[:-1].to_numpy() == pytest.approx(
        raw.std(ddof=0).to_numpy()
    )
    assert result.feature_mean[:-1].to_numpy() == pytest.approx(raw.mean().to_numpy())
    assert set(result.n_rows) == {len(y)}


def test_huber_coefficients_minimize_loss(spark, small_data, design):
    _, x, y = design
    result = (
        credit_models.robust_credit_model(spark, small_data)
        .toPandas()
        .set_index("feature")
        .loc[x.columns]
    )
    residual = y - x.to_numpy() @ result.coefficient.to_numpy()
    assert np.abs(x.T @ np.clip(residual, -1, 1)).max() / len(y) < 1e-6
    loss = np.where(
        np.abs(residual) <= 1, residual**2 / 2, np.abs(residual) - 0.5
    ).mean()
    assert result.mean_loss.to_numpy() == pytest.approx(loss)


def test_constant_and_duplicate_features_get_minimum_norm_weights(spark):
    rows = [(x, x, 0.1, 5 + 4 * x) for x in (-1.0, 1.0) * 20]
    df = create_small_df(
        spark, rows, "a double, twin double, constant double, y double"
    )
    for fit in (linear.fit_least_squares, linear.fit_huber):
        weights = fit(df, ["a", "twin", "constant"], "y").coefficients
        assert weights == pytest.approx(
            {"a": 2, "twin": 2, "constant": 0, "intercept": 5}
        )
    with pytest.raises(ValueError, match="no rows"):
        linear.fit_least_squares(df.where("y > 100"), ["a"], "y")


@pytest.mark.parametrize("mistyped", [3000.0, 2e9])
def test_huber_fit_is_robust_to_label_outlier(spark, mistyped):
    df = create_small_df(
        spark,
        [(x, 5 + 4 * x) for x in (-1.0, 1.0) * 100] + [(1.0, mistyped)],
        "a double, y double",
    )
    fit = linear.fit_huber(df.coalesce(1), ["a"], "y")
    assert (
        fit.coefficients == pytest.approx({"a": 4, "intercept": 5}, abs=0.05)
        and fit.passes < 30
    )


def test_rnn_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    net = RecurrentNet.initial(hidden=3, seed=1)
    labels = rng.random(6)
    inputs = rng.normal(size=(9 + 8 * 5, 6))
    inputs[-8:] = np.arange(8)[:, None] < np.array([0, 1, 3, 5, 8, 8])

    def loss(weights):
        return (
            np.mean((replace(net, weights=weights).predict(inputs) - labels) ** 2) / 2
        )

    numerical_grad = [
        (loss(net.weights + step) - loss(net.weights - step)) / 2e-6
        for step in 1e-6 * np.eye(len(net.weights))
    ]
    assert net.gradient(inputs, labels) == pytest.approx(numerical_grad, abs=1e-7)


def forecast_third_term(spark, make_terms):
    """Fit the RNN on (term, gpa, completed, method, subject group) rows; return distinct term-3 (label, prediction) pairs."""
    rows = [
        (str(student), *term) for student in range(3000) for term in make_terms(student)
    ]
    ddl = "ma_so_sv string, term int, gpa double, tc_hoanthanh int, ptxt string, tohop_xt string"
    null_cols = [
        f"int(NULL) AS {name}"
        for name in ("nam_tuyensinh", "diem_trungtuyen", "diem_chuan")
    ]
    panel = create_small_df(spark, rows, ddl).selectExpr(
        "*", "2D AS cpa", "20 AS tc_dangky", *null_cols
    )
    third_terms = materialize(with_prior_sequences(panel).where("term = 3"))
    forecasts = with_recurrent_forecast(third_terms, *fit_recurrent(third_terms))
    return sorted(forecasts.select("tc_hoanthanh", "prediction").distinct().collect())


def rising_or_falling(student):
    """Return the same grades in rising or falling order; rising students complete more credits in term 3."""
    first_gpa, second_gpa, completed = (1.0, 3.0, 18) if student % 2 else (3.0, 1.0, 6)
    return [
        (*term, None, None)
        for term in [(1, first_gpa, 15), (2, second_gpa, 15), (3, 2.0, completed)]
    ]


def by_subject_group(student):
    return [(3, 2.0, 18, "1", "A00") if student % 2 else (3, 2.0, 6, "1", "D01")]


def by_rare_method(student):
    return [(3, 2.0, 18, "777", "A00") if student % 2 else (3, 2.0, 6, "888", "A00")]


@pytest.mark.parametrize(
    "terms_of", [rising_or_falling, by_subject_group, by_rare_method]
)
def test_rnn_learns_from_sequence_order_or_single_categorical_feature(spark, terms_of):
    assert forecast_third_term(spark, terms_of) == [
        pytest.approx((6, 6), abs=1),
        pytest.approx((18, 18), abs=1),
    ]


def test_sequence_model_beats_baseline_and_caps_sequence_length(
    spark, medium_data, sides
):
    predictions = credit_models.sequence_credit_model(spark, medium_data).toPandas()
    assert_beats_mean_baseline(predictions, sides)
    lengths = predictions.merge(query_to_pandas("term_sequence", medium_data))
    assert (lengths.seq_len == lengths.n_previous.clip(upper=8)).all()
