"""Tests that skew-handling operators return exact results and that physical plans have the expected shape."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from termcast.operators import skew
from termcast.operators.importance import sample_students
from termcast.operators.incremental import open_panel_table
from termcast.operators.ordering import (
    with_global_lag,
    with_row_number,
    with_exclusive_cumsum,
)
from termcast.operators.quantiles import compute_quantiles, value_counts
from termcast.operators.skew import join_summary, skew_aware_join
from termcast.plans import features, forecasts, history
from termcast.plans.dataset import Dataset
from termcast.sources.scratch import create_small_df
from tests.compare import collect_rows

pytestmark = pytest.mark.usefixtures("like_large_data")


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def skewed(spark):
    """Return a skewed fact table (one third hot key, one third null keys) and a lookup table covering most keys."""
    key = F.expr("CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE int(id) END")
    facts_df = spark.range(0, 60_000, numPartitions=40).select(key.alias("key"))
    return facts_df, spark.range(50_000).selectExpr("id AS key", "-id AS value")


def test_skew_aware_join_balances_hot_and_null_keys(skewed, monkeypatch):
    facts_df, lookup_df = skewed
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 1000)
    joined_df = skew_aware_join(facts_df, lookup_df, ["key"])
    assert collect_rows(joined_df) == collect_rows(
        facts_df.join(lookup_df, "key", "left")
    )
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) == 8 and max(partition_sizes) < 2 * 60_000 / 8


def test_skew_aware_join_handles_empty_input(skewed):
    facts_df, lookup_df = skewed
    assert (
        skew_aware_join(facts_df.filter("key < 0"), lookup_df, ["key"]).collect() == []
    )


def test_join_summary_broadcasts_only_small_tables(skewed, plan_of, monkeypatch):
    facts_df, lookup_df = skewed
    broadcast_df = join_summary(facts_df, lookup_df, ["key"])
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 1000)
    shuffled_df = join_summary(facts_df, lookup_df, ["key"])
    assert "SortMergeJoin" not in plan_of(broadcast_df) and re.search(
        "SortMergeJoin.*LeftOuter", plan_of(shuffled_df)
    )
    assert collect_rows(broadcast_df) == collect_rows(shuffled_df)


def test_row_numbers_are_consecutive_across_partitions(spark):
    values = random.Random(3).sample(range(10**6), 5000)
    df = create_small_df(spark, [(value,) for value in values], "x int")
    numbered_df = with_row_number(df, [F.desc("x")], "n")
    assert numbered_df.rdd.getNumPartitions() == 8
    assert [(row.n, row.x) for row in numbered_df.collect()] == list(
        enumerate(sorted(values, reverse=True), start=1)
    )
    assert collect_rows(with_global_lag(df, ["x"], "x", "before")) == list(
        zip(sorted(values), [None, *sorted(values)])
    )
    assert with_row_number(df.filter("x < 0"), ["x"], "n").collect() == []


@pytest.mark.parametrize("within", [[], ["group"]])
def test_exclusive_cumsum_accumulates_across_partitions(spark, within):
    group_expr = "CASE WHEN id % 3 = 0 THEN NULL WHEN id % 3 = 1 THEN 7 ELSE id % 50 END AS group"
    df = spark.range(3000).selectExpr("id", group_expr, "id % 11 AS amount")
    preceding_window = (
        Window.partitionBy(*within)
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected = df.withColumn("before", F.sum("amount").over(preceding_window)).fillna(
        {"before": 0}
    )
    assert collect_rows(
        with_exclusive_cumsum(df, ["id"], {"before": F.col("amount")}, within)
    ) == collect_rows(expected)


def test_quantiles_are_exact(spark):
    rng = np.random.default_rng(5)
    groups = {
        "spread": rng.normal(0, 1, 3001) * 10.0 ** rng.integers(-6, 6, 3001),
        "tied": rng.integers(-2, 3, 1000).astype(float),
        "close": 1 + rng.random(500) * 1e-9,
        "two": np.array([-1e300, 5.0]),
        "one": np.array([0.1]),
    }
    rows = [
        (name, value)
        for name, values in groups.items()
        for value in [*values.tolist(), None]
    ] + [("none", None)]
    probs = {"lowest": 0.0, "q1": 0.25, "median": 0.5, "p99": 0.99, "highest": 1.0}
    actual = compute_quantiles(
        value_counts(create_small_df(spark, rows, "g string, x double"), ["g"], ["x"]),
        ["g"],
        probs,
    )
    assert {name: values for name, *values in collect_rows(actual, "g", *probs)} == {
        name: pytest.approx(np.quantile(values, list(probs.values())), rel=1e-13)
        for name, values in groups.items()
    }


def test_postings_are_partially_deduplicated_before_first_shuffle(
    spark, small_data, plan_of
):
    plan = plan_of(history.gpa_history(spark, small_data))
    assert re.search(r"Exchange[^\n]*\n[^\n]*WindowGroupLimit[^\n]*Partial", plan)
    assert plan.count("Exchange") == 2
    assert "tc_dangky" not in plan and "cpa" not in plan


def test_all_features_share_one_shuffle_by_student(spark, small_data, plan_of):
    plan = plan_of(features.training_matrix(spark, small_data))
    assert plan.count("Exchange") == 3
    assert plan.count("FileScan") == 2


@pytest.mark.parametrize(
    "job",
    [features.prediction_frame, features.latest_per_student, features.asof_features],
)
def test_small_request_set_filters_history_at_scan(
    spark, small_data, plan_of, monkeypatch, job
):
    filtered_df = job(spark, small_data)
    assert re.search(
        r"LeftSemi.*\n(.*(Filter|Project).*\n)*.*FileScan parquet \[record_id",
        plan_of(filtered_df),
    )
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", 10)
    unfiltered_df = job(spark, small_data)
    assert "Broadcast" not in plan_of(unfiltered_df) and collect_rows(
        unfiltered_df
    ) == collect_rows(filtered_df)


def test_small_load_prunes_buckets_and_avoids_shuffling_base(
    spark, small_data, tmp_path, plan_of
):
    data = Dataset(spark, small_data)
    table = open_panel_table(spark, str(tmp_path))
    table.replace(data.panel)
    table.upsert(data.panel.filter("record_id % 50 = 0"))
    load_df = data.records.filter(F.col("ma_so_sv") == data.panel.first().ma_so_sv)
    matched_df = table.read(matching=load_df)
    assert (
        len(
            {
                bucket
                for file in matched_df.inputFiles()
                for bucket in re.findall(r"_bucket=\d+", file)
            }
        )
        == 1
    )
    assert collect_rows(matched_df) == collect_rows(
        data.panel.join(load_df, "ma_so_sv", "left_semi")
    )
    for plan in (plan_of(matched_df), plan_of(table.read())):
        assert "SortMergeJoin" not in plan and re.search(
            "BroadcastHashJoin.*LeftAnti", plan
        )


def test_student_sampling_is_pushed_down_to_scans(spark, small_data, plan_of):
    plan = plan_of(sample_students(Dataset(spark, small_data).features, 0.1, seed=1))
    assert len(re.findall(r"Filter.*xxhash64.*\n.*FileScan", plan)) == 2


def test_asof_join_reuses_shuffle_by_student(spark, small_data, plan_of):
    assert "hashpartitioning(_student" not in plan_of(
        features.asof_features(spark, small_data)
    )


def test_asof_forecast_avoids_shuffle_by_request_id(spark, small_data, plan_of):
    assert "hashpartitioning(request_id" not in plan_of(
        forecasts.asof_forecast(spark, small_data)
    )
