"""Tests that streaming jobs match batch results regardless of arrival order or restarts."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from termcast.operators.incremental import next_term_history
from termcast.plans import cleaning, forecasts, streams
from termcast.plans.dataset import Dataset
from termcast.session import configured
from termcast.sources.keyed_table import KeyedTable
from termcast.sources.schemas import RECORDS, REQUESTS, UPLOADS
from termcast.sources.tables import Inputs
from termcast.streaming import requests, uploads
from termcast.streaming.batches import STATE_PROVIDER, read_appended
from termcast.streaming.postings import quality_table, start_quality_monitor
from tests import samples
from tests.compare import approx_rows, collect_rows, query_to_pandas
from tests.samples import date_from_offset


class LandingZone:
    """Landing directory for one table (one file per micro-batch) and output directory for the job that reads it."""

    def __init__(self, tmp_path, data, table):
        self.folder = tmp_path / "landing"
        self.output = str(tmp_path / "job")
        self.table = table
        self.folder.mkdir()
        self.inputs = Inputs(data, {table.name: str(self.folder)}, files_per_batch=1)

    def deliver(self, *rows):
        self._write(samples.make_arrow_table(self.table, rows))

    def deliver_everything_shuffled(self):
        arrow_table = pq.read_table(f"{self.inputs.folder}/{self.table.name}.parquet")
        for indices in np.array_split(
            np.random.default_rng(0).permutation(arrow_table.num_rows), 3
        ):
            self._write(arrow_table.take(indices))

    def kinds_of_state_files(self):
        """Return the state file extensions present: .changelog for RocksDB, .delta for the HDFS-backed store."""
        return {
            file.suffix for file in Path(self.output, "checkpoint", "state").rglob("*")
        } & {".changelog", ".delta"}

    def _write(self, arrow_table):
        pq.write_table(
            arrow_table, self.folder / f"{len(list(self.folder.iterdir()))}.parquet"
        )


@pytest.fixture
def run_with_a_stop(spark, monkeypatch):
    """Return a runner that injects a failure after the Nth call to a function, then restarts the job."""

    def run(job, landing, target, func_name, fail_after):
        original, results = getattr(target, func_name), []

        def inject_failure(*args, **kwargs):
            results.append(original(*args, **kwargs))
            if len(results) == fail_after:
                raise RuntimeError("stopped by the test")
            return results[-1]

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped by the test"
        ):
            patch.setattr(target, func_name, inject_failure)
            job(spark, landing.inputs, landing.output)
        return job(spark, landing.inputs, landing.output)

    return run


def test_streamed_panel_matches_batch(spark, tmp_path, odd_data, run_with_a_stop):
    landing = LandingZone(tmp_path, odd_data, RECORDS)
    landing.deliver_everything_shuffled()
    panel_df = run_with_a_stop(
        streams.stream_current_records, landing, KeyedTable, "upsert", fail_after=2
    )
    assert collect_rows(panel_df) == collect_rows(
        cleaning.current_records(spark, odd_data), *panel_df.columns
    )
    invalid_counts = (
        query_to_pandas("rejected_records", odd_data)
        .query("reason != 'superseded'")
        .groupby("reason")
        .deliveries.sum()
    )
    quarantine_df = read_appended(spark, f"{landing.output}/quarantine")
    assert dict(quarantine_df.groupBy("reason").count().collect()) == dict(
        invalid_counts
    )


@pytest.mark.parametrize("writes_before_stop", [3, 4])
def test_streamed_histories_match_batch(
    spark, tmp_path, odd_data, run_with_a_stop, writes_before_stop
):
    landing = LandingZone(tmp_path, odd_data, RECORDS)
    landing.deliver_everything_shuffled()
    history_df = run_with_a_stop(
        streams.stream_student_history,
        landing,
        KeyedTable,
        "upsert",
        writes_before_stop,
    )
    assert collect_rows(history_df) == collect_rows(
        next_term_history(Dataset(spark, odd_data).panel)
    )


def test_late_duplicate_postings_are_counted_once(
    spark, tmp_path, worked_example, run_with_a_stop
):
    landing = LandingZone(tmp_path, worked_example, RECORDS)
    duplicate = (1, "a", "HK1 2020-2021", 2.0, samples.NAN, 10, 12, date_from_offset(6))
    landing.deliver(
        duplicate,
        duplicate,
        (2, "", "HK1 2020-2021", 2.0, 2.0, None, 12, date_from_offset(700)),
    )
    streams.stream_posting_quality(spark, landing.inputs, landing.output)
    landing.deliver(
        duplicate, (3, "a", "unknown", 2.0, 2.0, 10, 10, date_from_offset(0))
    )
    weekly_df = run_with_a_stop(
        streams.stream_posting_quality, landing, KeyedTable, "upsert", fail_after=1
    )
    assert collect_rows(weekly_df) == [
        (date_from_offset(0).date(), 2, 1, 1, 1),
        (date_from_offset(700).date(), 1, 1, 0, 0),
    ]
    assert (
        landing.kinds_of_state_files() == {".changelog"}
        and spark.conf.get(STATE_PROVIDER, None) is None
    )


def test_stream_uses_configured_state_store_provider(spark, tmp_path, worked_example):
    landing = LandingZone(tmp_path, worked_example, RECORDS)
    landing.deliver((1, "a", "HK1 2020-2021", 2.0, 2.0, 10, 10, date_from_offset(0)))
    hdfs_provider = (
        "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    )
    with configured(spark, {STATE_PROVIDER: hdfs_provider}):
        streams.stream_posting_quality(spark, landing.inputs, landing.output)
    assert landing.kinds_of_state_files() == {".delta"}


def test_streamed_request_scoring_matches_batch(
    spark, tmp_path, odd_data, run_with_a_stop
):
    landing = LandingZone(tmp_path, odd_data, REQUESTS)
    landing.deliver_everything_shuffled()
    scored_df = run_with_a_stop(
        streams.stream_request_scoring, landing, requests, "append_batch", fail_after=2
    )
    columns = ("request_id", "ma_so_sv", "pred_pass_rate", "pred_tc_hoanthanh")
    assert collect_rows(scored_df, *columns) == collect_rows(
        forecasts.credit_forecast(spark, odd_data), *columns
    )


def test_watchlist_reflects_latest_request_per_student(
    spark, tmp_path, worked_example, run_with_a_stop
):
    landing = LandingZone(tmp_path, worked_example, REQUESTS)
    safe_term = "HK2 2023-2024"
    landing.deliver(
        (1, "SV1", None, 20, date_from_offset(5)),
        (2, "SV2", None, 20, date_from_offset(5)),
        (3, None, None, 20, date_from_offset(5)),
    )
    watchlist_df = streams.stream_risk_watchlist(spark, landing.inputs, landing.output)
    assert collect_rows(watchlist_df) == approx_rows(
        [("SV1", 1, 20, 0.3), ("SV2", 2, 20, 0.3)]
    )

    landing.deliver(
        (4, "SV1", safe_term, 20, date_from_offset(6)),
        (5, "SV2", "HK1 2023-2024", 10, date_from_offset(4)),
    )
    watchlist_df = run_with_a_stop(
        streams.stream_risk_watchlist, landing, KeyedTable, "upsert", fail_after=1
    )
    assert collect_rows(watchlist_df) == approx_rows([("SV2", 2, 20, 0.3)])

    landing.deliver((6, "SV1", None, 30, date_from_offset(6)))
    watchlist_df = streams.stream_risk_watchlist(spark, landing.inputs, landing.output)
    assert collect_rows(watchlist_df) == approx_rows(
        [("SV1", 6, 30, 0.3), ("SV2", 2, 20, 0.3)]
    )
    assert landing.kinds_of_state_files() == {".changelog"}


def test_each_upload_produces_exactly_one_receipt(
    spark, tmp_path, worked_example, run_with_a_stop
):
    landing = LandingZone(tmp_path, worked_example, UPLOADS)
    landing.deliver(
        *samples.make_uploads(
            "MA_SO_SV,TC_DANGKY\nSV1,18\nSV4,20\n", "TC_DANGKY,MA_SO_SV"
        )
    )
    landing.deliver(*samples.make_uploads('"cut off', None, first_id=3))
    receipts_df = run_with_a_stop(
        streams.stream_upload_scoring, landing, uploads, "append_batch", fail_after=2
    )
    assert collect_rows(receipts_df) == approx_rows(
        [
            (1, "ok", "HK2 2023-2024", 2, 1, 38, 24),
            (2, "ok", "HK2 2023-2024", 0, 0, 0, 0),
            (3, "unreadable", *[None] * 5),
            (4, "empty", *[None] * 5),
        ]
    )
    assert read_appended(spark, f"{landing.output}/forecasts").count() == 2
    quarantine_df = read_appended(spark, f"{landing.output}/quarantine")
    assert collect_rows(quarantine_df, "reason", "csv_text") == [
        ("empty", None),
        ("unreadable", '"cut off'),
    ]


def test_postings_are_deduplicated_before_reaching_state_store(spark, tmp_path):
    first, second = samples.postings(
        ("A", "HK1 2023-2024", 2.0, None, 10, 5),
        ("B", "HK1 2023-2024", 2.0, 2.0, 10, 12),
    )
    input_dir = samples.write_tables(
        tmp_path / "inbox", {"academic_records": [*[first] * 5000, second]}
    )
    records_df = spark.readStream.schema(RECORDS.ddl).parquet(input_dir)
    query = start_quality_monitor(records_df, str(tmp_path / "out"))
    query.awaitTermination()
    (dedupe_op,) = (
        op
        for op in query.recentProgress[0].stateOperators
        if op.operatorName == "dedupe"
    )
    assert (
        dedupe_op.numRowsUpdated,
        dedupe_op.customMetrics["numDroppedDuplicateRows"],
    ) == (2, 0)
    weekly_df = quality_table(spark, str(tmp_path / "out")).read()
    assert collect_rows(
        weekly_df, "n_postings", "n_missing_gpa", "n_over_completed"
    ) == [(2, 1, 1)]
