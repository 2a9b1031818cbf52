"""Tests for state persisted between runs: panels, feature tables, vocabularies, fingerprints and attributions."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from termcast.operators.features import build_features
from termcast.operators.follow_up import ForecastStore
from termcast.operators.incremental import (
    refresh_features,
    store_features,
    open_panel_table,
)
from termcast.operators.panel import build_panel
from termcast.plans import explanations, features, maintenance, preparation
from termcast.plans.dataset import Dataset
from termcast.sources.keyed_table import KeyedTable
from termcast.sources.scratch import materialize
from termcast.sources.tables import Inputs
from tests import samples
from tests.compare import approx_rows, read_csv_export, collect_rows
from tests.samples import date_from_offset


def test_merge_handles_late_and_replayed_loads(spark, tmp_path):
    initial = [
        (1, "a", "HK1 2020-2021", 1.0, 1.0, 10, 1, date_from_offset(1)),
        (2, "b", "HK1 2020-2021", 1.0, 1.0, 10, 1, date_from_offset(1)),
    ]
    regrade = [
        (5, "a", "2020-2021-1", None, 3.0, 10, 3, date_from_offset(9)),
        (6, "a", "unknown", 3.0, 3.0, 10, 3, date_from_offset(9)),
    ]
    late = [
        (7, "a", "HK1 2020-2021", 2.0, 2.0, 10, 2, date_from_offset(5)),
        (8, "c", "HK1 2020-2021", 2.0, 2.0, 10, 2, date_from_offset(5)),
    ]
    for load_no, rows in enumerate([initial, regrade, late, regrade], start=1):
        input_dir = samples.write_tables(
            tmp_path / f"load{load_no}", {"academic_records": rows}
        )
        panel_df = maintenance.merge_postings(spark, input_dir, str(tmp_path), load_no)
    assert collect_rows(
        panel_df, "ma_so_sv", "record_id", "cpa", "first_load", "last_load"
    ) == [
        ("a", 5, None, 1, 2),
        ("b", 2, 1.0, 1, 1),
        ("c", 8, 2.0, 3, 3),
    ]
    assert not list(max((tmp_path / "panel").iterdir()).rglob("*.parquet"))


def test_refresh_recomputes_changed_and_downstream_terms(
    spark, tmp_path, worked_example
):
    features.feature_table(spark, worked_example, str(tmp_path))
    new_records = [
        (20, "SV1", "HK1 2023-2024", 3.0, 1.0, 10, 0, date_from_offset(50)),
        (21, "SV3", "HK1 2022-2023", 2.0, 2.0, 10, 5, date_from_offset(50)),
        (22, "SV2", "HK1 2023-2024", 0.0, 0.0, 10, 0, date_from_offset(-50)),
    ]
    input_dir = samples.write_tables(
        tmp_path / "news", {"academic_records": new_records}
    )
    inputs = Inputs(
        worked_example, {"academic_records": f"{input_dir}/academic_records.parquet"}
    )
    refreshed_df = maintenance.refresh_features(spark, inputs, str(tmp_path))
    assert collect_rows(refreshed_df, "ma_so_sv", "hoc_ky", "change", "lag1_gpa") == [
        ("SV1", "HK1 2023-2024", "replaced", 2),
        ("SV1", "HK2 2023-2024", "downstream", 1),
        ("SV3", "HK1 2022-2023", "inserted", 0),
        ("SV3", "HK2 2022-2023", "downstream", 2),
    ]
    assert maintenance.refresh_features(spark, inputs, str(tmp_path)).isEmpty()


def test_incremental_refresh_matches_full_rebuild(spark, tmp_path, odd_data):
    data = Dataset(spark, odd_data)
    table = open_panel_table(spark, str(tmp_path))
    in_initial_load = F.xxhash64("record_id") > 0
    store_features(
        table,
        build_features(
            build_panel(data.records.filter(in_initial_load)), data.students
        ),
    )
    refresh_features(table, data.records.filter(~in_initial_load), data.students)
    assert collect_rows(table.read()) == collect_rows(data.features)
    with pytest.raises(ValueError, match="lag2_gpa"):
        store_features(table, data.features.drop("lag2_gpa"))


def test_reconcile_admission_applies_inserts_updates_and_deletes(
    spark, tmp_path, worked_example
):
    features.feature_table(spark, worked_example, str(tmp_path))
    entries = samples.entries(
        ("SV2", 2023, "999", "D01", 23.0, 20.0), ("SV3", 2021, "5", None, None, None)
    )
    corrected_dir = samples.write_tables(
        tmp_path / "corrected", {**samples.WORKED_EXAMPLE, "admission": entries}
    )
    assert maintenance.reconcile_admission(
        spark, worked_example, str(tmp_path)
    ).isEmpty()
    assert (
        maintenance.reconcile_admission(spark, corrected_dir, str(tmp_path)).count()
        == 7
    )
    stored_df = open_panel_table(spark, str(tmp_path / "feature_table")).read()
    assert collect_rows(stored_df) == collect_rows(
        Dataset(spark, corrected_dir).features
    )


def test_late_admission_entry_is_applied_only_if_newer(spark, tmp_path, worked_example):
    features.feature_table(spark, worked_example, str(tmp_path))
    late = [
        (0, "SV1", 2019, "1", "B00", 1.0, 1.0),
        (8, "SV2", *[None] * 5),
        (9, "SV3", 2021, *[None] * 4),
    ]
    late_dir = samples.write_tables(tmp_path / "late", {"admission": late})
    refreshed_df = maintenance.refresh_admission(spark, late_dir, str(tmp_path))
    expected = [
        ("SV2", "replaced", 8, None),
        ("SV2", "replaced", 8, None),
        ("SV3", "admitted", 9, 2),
    ]
    assert (
        collect_rows(refreshed_df, "ma_so_sv", "change", "admission_id", "so_nam_hoc")
        == expected
    )
    assert maintenance.refresh_admission(spark, late_dir, str(tmp_path)).isEmpty()
    full_dir = samples.write_tables(
        tmp_path / "whole", {"admission": late, "academic_records": []}, worked_example
    )
    stored_df = open_panel_table(spark, str(tmp_path / "feature_table")).read()
    assert collect_rows(stored_df) == collect_rows(Dataset(spark, full_dir).features)


def test_forecast_refresh_recovers_from_failure_and_is_idempotent(
    spark, tmp_path, worked_example, monkeypatch
):
    new_records = [
        (20, "SV1", "HK2 2023-2024", 3.0, 3.0, 25, 25, date_from_offset(50)),
        (21, "SV2", "HK1 2024-2025", 2.0, 2.0, 10, 5, date_from_offset(50)),
        (22, "SV3", "HK1 2022-2023", 2.0, 2.0, 10, 10, date_from_offset(50)),
        (23, "SV4", "HK3 2023-2024", 1.0, 1.0, 10, 0, date_from_offset(50)),
    ]
    input_dir = samples.write_tables(
        tmp_path / "news", {**samples.WORKED_EXAMPLE, "academic_records": new_records}
    )
    maintenance.store_forecasts(spark, worked_example, str(tmp_path))
    original_upsert = KeyedTable.upsert

    def upsert_then_fail(table, df):
        original_upsert(table, df)
        raise RuntimeError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(KeyedTable, "upsert", upsert_then_fail)
        maintenance.refresh_forecasts(spark, input_dir, str(tmp_path))
    assert collect_rows(
        maintenance.refresh_forecasts(spark, input_dir, str(tmp_path))
    ) == approx_rows(
        [
            (1, "SV1", 1, 0.3, "high", 1, 18, "low", "better"),
            (3, "SV3", 1, 1, "low", 1, 14, "low", "same"),
            (4, "SV4", 1, 0.8, "low", 0.3, 6, "high", "worse"),
        ]
    )
    assert maintenance.refresh_forecasts(spark, input_dir, str(tmp_path)).isEmpty()
    assert sorted(
        row["MA_SO_SV"] for row in read_csv_export(tmp_path / "band_changes.csv")
    ) == ["SV1", "SV4"]
    stored_df = ForecastStore(spark, str(tmp_path)).forecasts.read()
    assert collect_rows(stored_df, "request_id", "band") == [
        (1, "low"),
        (2, "medium"),
        (3, "low"),
        (4, "high"),
    ]


def test_stored_vocabularies_keep_one_hot_encoding_stable(
    spark, tmp_path, worked_example
):
    preparation.one_hot_fitted(spark, worked_example, str(tmp_path))
    new_entries = samples.entries(
        ("x", 2020, "999", None, 1.0, 1.0), ("y", 2020, "007", "A00", 1.0, 1.0)
    )
    input_dir = samples.write_tables(tmp_path / "later", {"admission": new_entries})
    assert collect_rows(
        preparation.one_hot_fitted(spark, input_dir, str(tmp_path))
    ) == [
        ("x", [0, 1, 0], [0, 0, 1]),
        ("y", [0, 0, 0], [1, 0, 0]),
    ]


def test_input_fingerprints_change_only_for_modified_tables(
    spark, tmp_path, worked_example
):
    changed_dir = samples.write_tables(
        tmp_path, {**samples.WORKED_EXAMPLE, "admission": []}
    )
    before, after = (
        collect_rows(maintenance.input_fingerprints(spark, path))
        for path in (worked_example, changed_dir)
    )
    assert [row[:3] for row in after if row not in before] == [("admission", 0, 7)]


@pytest.fixture(scope="module")
def example(spark, worked_example):
    data = Dataset(spark, worked_example)
    return materialize(data.snapshot_requests("HK2 2023-2024")), data.nodes


def test_stored_explanations_are_reused_on_rerun(spark, tmp_path, worked_example):
    runs = [
        explanations.stored_explanations(spark, worked_example, str(tmp_path)).collect()
        for _ in range(2)
    ]
    assert [{row.reused for row in rows} for rows in runs] == [{False}, {True}]
    raw_rates = [row.expected_value + sum(row.attributions) for row in sorted(runs[1])]
    assert raw_rates == pytest.approx([1.1, 0.5, 0.5, 0.3])
