"""Tests that per-task input, memory use and shuffle size stay bounded as tables grow."""

import re

import pytest
from pyspark.sql import functions as F

from termcast.models import batches
from termcast.operators import panel, skew
from termcast.plans import features, profiling
from termcast.plans.dataset import Dataset
from termcast.sources import keyed_table
from termcast.sources.csv_files import write_csv
from termcast.sources.keyed_table import KeyedTable
from termcast.sources.scratch import materialize
from tests.compare import collect_rows


@pytest.fixture
def stored(spark, tmp_path, monkeypatch, like_large_data):
    """Return a table of keys 0-499 at steps 0 and 1, with key 1 updated, key 2 deleted and key broadcast disabled."""
    monkeypatch.setattr(keyed_table, "MAX_BROADCAST_KEYS", 0)
    table = KeyedTable(spark, str(tmp_path), ["key", "step"])
    df = spark.range(1000).selectExpr(
        "id div 2 AS key", "id % 2 AS step", "'first' AS value"
    )
    table.replace(df)
    table.upsert(
        df.filter("key IN (1, 2)").withColumn("value", F.lit("second")),
        remove=F.col("key") == 2,
    )
    return table


def test_aggregation_scales_task_count_not_task_size(spark, monkeypatch):
    monkeypatch.setattr(skew, "SMALL_TASK_BYTES", 50_000)
    df = materialize(spark.range(200_000).select(F.xxhash64("id").alias("x")))
    conf_key = "files.maxPartitionBytes"
    original_bytes = spark.conf.get(f"spark.sql.{conf_key}")
    distinct_df = skew.materialize_with_small_partitions(
        df.distinct().withColumn("task", F.spark_partition_id()), [df]
    )
    sizes = [size for _, size in distinct_df.groupBy("task").count().collect()]
    assert (
        sum(sizes) == 200_000
        and max(sizes) < 10_000
        and spark.conf.get(f"spark.sql.{conf_key}") == original_bytes
    )


def test_large_partition_is_split_into_multiple_csv_files(spark, tmp_path):
    write_csv(spark.range(0, 250_001, numPartitions=1), str(tmp_path / "ids"))
    parts = [file.read_text().split() for file in sorted(tmp_path.glob("ids/*.csv"))]
    assert parts == [["ID", *map(str, range(250_000))], ["ID", "250000"]]


def test_new_and_stored_rows_share_one_shuffle(spark, stored, capsys):
    new_df = spark.range(1, 3).selectExpr("id AS key", "0L AS step", "'new' AS value")
    union_df = stored.alongside(new_df, matching=new_df)
    union_df.groupBy("key").count().explain()
    assert (
        len(
            re.findall(
                "Exchange hashpartitioning.key.*REPARTITION", capsys.readouterr().out
            )
        )
        == 1
    )
    assert collect_rows(union_df) == [
        (1, 0, "new", False),
        (1, 0, "second", True),
        (1, 1, "second", True),
        (2, 0, "new", False),
    ]


def test_cached_batches_convert_each_row_once(spark):
    converted_count = spark.sparkContext.accumulator(0)
    with batches.cached_batches(
        spark.range(100), lambda columns: converted_count.add(columns.size) or columns
    ) as rdd:
        assert [rdd.map(lambda columns: columns.sum()).sum() for _ in range(3)] == [
            4950
        ] * 3
    assert converted_count.value == 100 and not rdd.is_cached


def test_large_changeset_is_merged_in_one_shuffle(stored, capsys):
    stored.read().explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert dict(stored.read().groupBy("value").count().collect()) == {
        "first": 996,
        "second": 2,
    }


def test_large_key_set_filters_stored_table_at_scan(spark, stored, capsys):
    matched_df = stored.read(matching=spark.range(1, 4).selectExpr("id AS key"))
    matched_df.explain()
    assert re.search("BroadcastHashJoin.*LeftSemi", capsys.readouterr().out)
    assert collect_rows(matched_df) == [
        (1, 0, "second"),
        (1, 1, "second"),
        (3, 0, "first"),
        (3, 1, "first"),
    ]


def test_key_integrity_uses_small_input_partitions(spark, worked_example, monkeypatch):
    monkeypatch.setattr(
        skew,
        "materialize",
        lambda _: int(spark.conf.get("spark.sql.files.maxPartitionBytes")),
    )
    assert profiling.key_integrity(spark, worked_example) == skew.SMALL_TASK_BYTES


def test_feature_table_build_shuffles_postings_once(
    spark, odd_data, tmp_path, monkeypatch, capsys, like_large_data
):
    monkeypatch.setattr(panel, "FEW_POSTINGS", -1)
    original_store = features.store_features
    monkeypatch.setattr(
        features,
        "store_features",
        lambda table, df: df.explain() or original_store(table, df),
    )
    features.feature_table(spark, odd_data, str(tmp_path))
    # One shuffle is for the postings and the other is for the admission entries.
    assert capsys.readouterr().out.count("Exchange") == 2
    feature_table = KeyedTable(
        spark, str(tmp_path / "feature_table"), ["ma_so_sv", "term"]
    )
    assert collect_rows(feature_table.read()) == collect_rows(
        Dataset(spark, odd_data).features
    )


def test_hot_key_postings_are_deduplicated_before_shuffle_by_student(
    spark, odd_data, monkeypatch
):
    monkeypatch.setattr(panel, "FEW_POSTINGS", -1)
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 400)
    records_df = Dataset(spark, odd_data).records.withColumn(
        "ma_so_sv", F.expr("IF(record_id % 2 = 0, 'x', ma_so_sv)")
    )
    expected = panel.build_panel(records_df)
    input_dfs = []
    monkeypatch.setattr(
        panel,
        "latest_per_key",
        lambda *args: input_dfs.append(args[0]) or skew.latest_per_key(*args),
    )
    assert collect_rows(panel.build_panel_by_student(records_df)) == collect_rows(
        expected
    )
    assert (
        input_dfs[-1].filter("ma_so_sv = 'x'").count()
        == expected.filter("ma_so_sv = 'x'").count()
        < 400
    )
