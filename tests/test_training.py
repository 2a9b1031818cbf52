"""Tests for training, tuning and publishing the pass-rate model."""

import json

import numpy as np
import pytest
from termcast.plans import training
from termcast.plans.dataset import Dataset
from termcast.sources.csv_files import write_csv
from tests.compare import read_csv_export, rmse, query_to_pandas


def test_baseline_outperforms_mean_predictor_on_holdout(spark, medium_data, tmp_path):
    predictions = training.holdout_evaluate(
        spark, medium_data, str(tmp_path), max_trees=4
    ).toPandas()
    matrix = query_to_pandas("training_matrix", medium_data)
    train = matrix.query("split == 'train'")
    valid = matrix.query("split == 'valid'")
    assert sorted(predictions.ma_so_sv) == sorted(valid.ma_so_sv) and set(
        predictions.trees
    ) == {4}
    holdout_rmse = rmse(predictions.pass_rate, predictions.raw_rate)
    assert predictions.rmse.to_numpy() == pytest.approx(holdout_rmse)
    assert holdout_rmse < 0.95 * rmse(valid.pass_rate, train.pass_rate.mean())
    report = json.loads((tmp_path / "baseline.json").read_text())
    assert len(report["rmse_by_tree"]) == 4 and report["rmse_by_tree"][
        -1
    ] == pytest.approx(holdout_rmse)
    assert report["rmse_of_mean"] == pytest.approx(
        rmse(valid.pass_rate, train.pass_rate.mean())
    )


def test_rolling_origin_folds_train_on_earlier_terms(spark, medium_data):
    fold_metrics = training.rolling_origin_validation(
        spark, medium_data, max_trees=2
    ).collect()
    folds = query_to_pandas("rolling_origin_folds", medium_data).merge(
        query_to_pandas("panel", medium_data)
    )
    assert [row.fold for row in fold_metrics] == [1, 2, 3, 4, 5]
    for row in fold_metrics:
        train, valid = (
            folds[(folds.fold == row.fold) & (folds.split == split)]
            for split in ("train", "valid")
        )
        assert (row.valid_term, row.n_train, row.n_valid) == (
            valid.hoc_ky.iloc[0],
            len(train),
            len(valid),
        )
        assert row.baseline_rmse == pytest.approx(
            rmse(valid.pass_rate, train.pass_rate.mean())
        )
        assert row.rmse < 0.95 * row.baseline_rmse


def test_end_to_end_from_csv_to_submission(spark, small_data, tmp_path):
    for name, df in Dataset(spark, small_data).deliveries.items():
        write_csv(df, str(tmp_path / f"{name}.csv"))
    output_dir = tmp_path / "run"
    predictions = training.train_and_submit(
        spark, str(tmp_path), str(output_dir), trials=2, max_trees=2
    ).toPandas()
    request_features = query_to_pandas("prediction_frame", small_data)
    joined = predictions.merge(request_features, on="request_id")
    assert (
        len(joined)
        == len(request_features)
        == len(read_csv_export(output_dir / "submission.csv"))
    )
    assert joined.pred_pass_rate.between(0, 1).all()
    assert (joined.pred_tc_hoanthanh == joined.pred_pass_rate * joined.tc_dangky).all()
    assert (
        joined.query("hist_avg_gpa > 0")[["pred_pass_rate", "hist_avg_gpa"]]
        .corr()
        .iloc[0, 1]
        > 0.3
    )
    assert {"table_sizes", "splits", "baseline", "best_params"} <= {
        file.stem for file in output_dir.glob("*.json")
    }

    rerun = training.train_and_submit(
        spark, str(tmp_path), str(output_dir), trials=0, max_trees=2
    ).toPandas()
    assert rerun.sort_values("request_id").pred_pass_rate.tolist() == pytest.approx(
        predictions.sort_values("request_id").pred_pass_rate.tolist()
    )
    assert len(read_csv_export(output_dir / "submission.csv")) == len(request_features)


def test_holdout_filters_by_term_before_assembling_vectors(
    spark, worked_example, tmp_path, capsys
):
    training.holdout_evaluate(
        spark, worked_example, str(tmp_path), max_trees=1
    ).explain()
    downstream_plan, scan_plan = capsys.readouterr().out.split("Filter ")
    assert (
        "UDF" in downstream_plan
        and "UDF" not in scan_plan
        and "features" not in scan_plan
    )
