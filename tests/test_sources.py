"""Tests for CSV I/O, keyed tables and the checkpoint directory. All malformed files are synthetic."""

import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from termcast.plans import cleaning, forecasts
from termcast.sources import files, keyed_table
from termcast.sources.csv_files import write_csv
from termcast.sources.keyed_table import KeyedTable
from termcast.sources.output import Output
from termcast.sources.schemas import RECORDS, REQUESTS
from termcast.sources.scratch import (
    materialize,
    scratch_scope,
    get_checkpoint_dir,
    create_small_df,
)
from termcast.sources.tables import Inputs, read_table
from tests import samples
from tests.compare import read_csv_export, collect_rows


def load_requests_csv(spark, tmp_path, content: bytes, **options):
    (tmp_path / "forecast_requests.csv").write_bytes(content)
    return read_table(spark, Inputs(str(tmp_path), **options), REQUESTS)


def test_csv_round_trip_preserves_values(spark, tmp_path):
    texts = [
        "007",
        "1e5",
        " padded ",
        " ",
        "\t",
        '"',
        '""',
        'a"b',
        '"a" b',
        "a,b",
        "\\",
        '\\"',
        "#x",
        "NaN",
        "null",
    ]
    texts += [
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\n",
        "\r",
        "end\n",
        "Kỳ \U0001f600",
        "\ufeffx",
        "long " * 20_000,
    ]
    numbers = [0.1 + 0.2, 1e-320, 1.7976931348623157e308, -0.0, None]
    posted_at = samples.date_from_offset(1).replace(microsecond=1)
    rows = [
        (
            2**62 + i,
            text,
            text,
            numbers[i % 5],
            2.5,
            -samples.MAX_INT32,
            None,
            posted_at,
        )
        for i, text in enumerate(texts)
    ]
    write_csv(
        samples.make_df(spark, RECORDS, rows + rows),
        str(tmp_path / "academic_records.csv"),
    )
    assert collect_rows(read_table(spark, Inputs(str(tmp_path)), RECORDS)) == sorted(
        rows + rows, key=lambda row: row[0]
    )


def test_csv_round_trip_preserves_random_text(spark, tmp_path):
    rng, alphabet = (
        random.Random(4),
        "\0\x01\t\n\r\x1a \"#',;\\a0\x7f\x85\xa0\u2028\ufeff\uffff\U0001f600",
    )
    texts = ["".join(rng.choices(alphabet, k=rng.randint(1, 5))) for _ in range(4000)]
    rows = samples.requests(
        *((student, label, 1) for student, label in zip(texts, reversed(texts)))
    )
    write_csv(
        samples.make_df(spark, REQUESTS, rows), str(tmp_path / "forecast_requests.csv")
    )
    assert collect_rows(read_table(spark, Inputs(str(tmp_path)), REQUESTS)) == rows


def test_empty_strings_and_non_finite_numbers_load_as_null(spark, tmp_path):
    rows = samples.postings(("", None, samples.NAN, -samples.INF, None, 0))
    write_csv(
        samples.make_df(spark, RECORDS, rows), str(tmp_path / "academic_records.csv")
    )
    assert collect_rows(read_table(spark, Inputs(str(tmp_path)), RECORDS)) == [
        (1, *[None] * 5, 0, samples.date_from_offset(1))
    ]


@pytest.mark.parametrize("multiline", [True, False])
def test_columns_resolve_by_name_and_ids_follow_file_order(spark, tmp_path, multiline):
    content = "\ufeffTC_DANGKY,Lớp.1,ma_so_sv\r\n18.0,x,007\r\nNA,y,b\r\n".encode()
    requests_df = load_requests_csv(spark, tmp_path, content, multiline_csv=multiline)
    assert collect_rows(requests_df) == [
        (0, "007", None, 18, None),
        (1, "b", None, None, None),
    ]


@pytest.mark.parametrize("record", [b"a,18 tc", b"a,18.5", b"a,18,extra"])
def test_malformed_csv_error_includes_file_name(spark, tmp_path, record):
    with pytest.raises(OSError, match="Unreadable.*forecast_requests.csv"):
        load_requests_csv(spark, tmp_path, b"MA_SO_SV,TC_DANGKY\n" + record)


def test_error_identifies_missing_file_or_column(spark, tmp_path, worked_example):
    with pytest.raises(FileNotFoundError, match="academic_records.csv"):
        cleaning.load_inputs(spark, str(tmp_path))
    (tmp_path / "asked.csv").write_text("MA_SO_SV,HOC_KY\na,\n")
    with pytest.raises(ValueError, match="asked.csv: tc_dangky"):
        forecasts.credit_forecast(
            spark, Inputs(worked_example, {REQUESTS.name: str(tmp_path / "asked.csv")})
        )


def test_load_inputs_reports_table_sizes(spark, tmp_path, worked_example):
    loaded_df = cleaning.load_inputs(spark, worked_example, str(tmp_path))
    assert loaded_df.count() == 7 + 3 + 4
    assert files.read_json(spark, str(tmp_path / "table_sizes.json"))["admission"] == {
        "rows": 3,
        "columns": 7,
    }


@pytest.mark.usefixtures("like_large_data")
def test_export_preserves_row_order_across_part_files(spark, tmp_path, odd_data):
    row_count = cleaning.chronological_export(spark, odd_data, str(tmp_path)).count()
    assert len(list((tmp_path / "panel.csv").glob("part-*"))) == 8
    assert [
        int(row["ROW_NO"]) for row in read_csv_export(tmp_path / "panel.csv")
    ] == list(range(1, row_count + 1))


def test_rejected_postings_are_quarantined_intact_when_job_fails(
    spark, tmp_path, odd_data
):
    with pytest.raises(ValueError, match="postings lack a student or a valid term"):
        cleaning.rejected_records(spark, odd_data, str(tmp_path), max_faulty=0)
    stored_df = spark.read.parquet(str(tmp_path / "quarantine")).filter(
        "record_id = 900"
    )
    assert collect_rows(stored_df) == [
        (
            900,
            "tied",
            "HK1 2023-2024",
            1.0,
            1.0,
            10,
            1,
            samples.date_from_offset(5),
            "superseded",
            901,
            2,
        )
    ]


def make_key_value_df(spark, **values):
    return create_small_df(spark, values.items(), "key string, value int")


@pytest.mark.parametrize("compact_after", [2, 20])
def test_keyed_table_applies_upserts_and_deletes_in_order(
    spark, tmp_path, compact_after
):
    table = KeyedTable(spark, str(tmp_path), ["key"], compact_after=compact_after)
    assert table.read_if_any() is None
    table.upsert(
        make_key_value_df(spark, a=1, b=1, c=1, d=-1), remove=F.col("value") < 0
    )
    first_snapshot = table.read()
    table.upsert(make_key_value_df(spark, a=2, b=-1, e=None), remove=F.col("value") < 0)
    table.upsert(make_key_value_df(spark, a=-1), remove=F.col("value") < 0)
    table.upsert(make_key_value_df(spark, b=4))
    assert collect_rows(table.read()) == [("b", 4), ("c", 1), ("e", None)]
    assert collect_rows(first_snapshot) == [("a", 1), ("b", 1), ("c", 1)]
    table.replace(make_key_value_df(spark, z=9))
    assert collect_rows(table.read()) == [("z", 9)]


def test_keyed_table_keeps_highest_order_value_per_key(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], order=["value"])
    for values in ({"a": 5, "b": 1, "c": 1}, {"a": 2, "b": 7}, {"b": 3}):
        table.upsert(make_key_value_df(spark, **values))
    assert collect_rows(table.read()) == [("a", 5), ("b", 7), ("c", 1)]


def test_keyed_table_ignores_uncommitted_write(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.upsert(make_key_value_df(spark, a=1))
    table.upsert(make_key_value_df(spark, a=2, b=2))
    max(tmp_path.glob("*/_manifest.json")).write_text('{"version": ')
    assert collect_rows(table.read()) == [("a", 1)]
    table.upsert(make_key_value_df(spark, b=3))
    assert collect_rows(table.read()) == [("a", 1), ("b", 3)]


def test_compaction_skips_large_base_and_preserves_deletes(spark, tmp_path, configure):
    configure({"spark.sql.shuffle.partitions": "1"})
    table = KeyedTable(spark, str(tmp_path), ["key"], compact_after=2)
    table.replace(spark.range(100).selectExpr("concat('k', id) AS key", "0 AS value"))
    base_files = table.read().inputFiles()
    for values in ({"k1": -1}, {"k2": 2}, {"k3": 3}):
        table.upsert(make_key_value_df(spark, **values), remove=F.col("value") < 0)
    compacted_df = table.read()
    assert len(compacted_df.inputFiles()) == 2 and set(base_files) < set(
        compacted_df.inputFiles()
    )
    assert compacted_df.count() == 99 and collect_rows(
        compacted_df.filter("value != 0")
    ) == [("k2", 2), ("k3", 3)]


def test_run_deletes_only_its_own_superseded_versions(spark, tmp_path, monkeypatch):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.replace(make_key_value_df(spark, earlier_run=0))
    monkeypatch.delitem(keyed_table._versions_written, table.path)
    for value in range(4):
        table.replace(make_key_value_df(spark, a=value))
    assert sorted(int(folder.name) for folder in tmp_path.iterdir()) == [1, 4, 5]
    assert [int(Path(folder).name) for folder in table.superseded_folders()] == [1, 4]


def test_materialize_writes_to_checkpoint_dir(spark):
    (file,) = materialize(spark.range(0, 3, numPartitions=1)).inputFiles()
    assert str(Path(get_checkpoint_dir(spark).removeprefix("file:"))) in file


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_df = materialize(outer_df)
        assert scoped_df.count() == 3
    assert outer_df.count() == 3 and not any(
        files.exists(spark, file) for file in scoped_df.inputFiles()
    )


def test_job_does_not_overwrite_unmanaged_files(spark, tmp_path):
    (tmp_path / "submission.csv").write_text("someone's own work")
    with pytest.raises(FileExistsError, match="submission.csv"):
        Output(spark, str(tmp_path), "test").csv("submission", spark.range(3))
    assert (tmp_path / "submission.csv").read_text() == "someone's own work"


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
