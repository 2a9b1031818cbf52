import random
import zlib
from collections import Counter
from itertools import pairwise, product

import pytest

from termcast.llm import jobs
from termcast.llm.sharding import (
    assign_shards,
    shard_bounds,
    with_hilbert_index,
    write_shards,
)
from termcast.sources.scratch import create_small_df
from tests.compare import collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, read_rows


@pytest.mark.parametrize("n_axes, bits", [(1, 4), (2, 4), (3, 3), (4, 1)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(spark, n_axes, bits):
    axes = [f"axis{i}" for i in range(n_axes)]
    grid_df = create_small_df(
        spark,
        product(range(2**bits), repeat=n_axes),
        ", ".join(f"{axis} long" for axis in axes),
    )
    path = collect_rows(
        with_hilbert_index(grid_df.selectExpr("*", "array(*) AS cell"), axes, bits),
        "curve_index",
        "cell",
    )
    assert [index for index, _ in path] == list(range(2 ** (bits * n_axes)))
    assert all(
        sum(abs(a - b) for a, b in zip(cell, next_cell)) == 1
        for (_, cell), (_, next_cell) in pairwise(path)
    )


def test_job_splits_hilbert_curve_into_balanced_contiguous_shards(spark, odd_corpus):
    sharded_df = jobs.hilbert_shards(spark, odd_corpus)
    encoded_rows = [
        (doc_id, (text or "").encode()) for doc_id, text, *_ in read_rows(odd_corpus)
    ]
    expected = Counter(
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in encoded_rows
    )
    assert Counter(collect_rows(sharded_df, "doc_id", "size", "text_crc32")) == expected

    assignments = collect_rows(sharded_df, "shard", "slot", "curve_index")
    counts = Counter(shard for shard, *_ in assignments)
    assert [row[:2] for row in assignments] == [
        (shard, slot) for shard in range(8) for slot in range(counts[shard])
    ]
    assert max(counts.values()) - min(counts.values()) <= 1 and len(counts) == 8
    assert all(row[2] <= next_row[2] for row, next_row in pairwise(assignments))


def test_filter_on_any_dimension_prunes_most_shards_despite_skew(
    spark, like_large_data
):
    rng = random.Random(1)
    points = [
        (rng.paretovariate(0.5), f"{rng.random():.3f}", rng.randint(1, 99))
        for _ in range(4000)
    ]
    points_df = create_small_df(spark, points, "x double, name string, Shard int")
    sharded_df = assign_shards(points_df, ["x", "name"], 64)
    bounds = shard_bounds(sharded_df, ["x", "name"]).collect()
    assert sharded_df.columns == ["x", "name", "curve_index", "shard", "slot"]
    for x, name, _ in points[:20]:
        assert sum(shard.min_x <= x <= shard.max_x for shard in bounds) <= 20
        assert sum(shard.min_name <= name <= shard.max_name for shard in bounds) <= 20
    assert collect_rows(
        assign_shards(points_df.repartition(5), ["x", "name"], 64)
    ) == collect_rows(sharded_df)


def test_shard_weights_are_balanced_despite_hot_key(spark):
    points = [
        *[("hot", 10)] * 900,
        *((f"cold{i}", i) for i in range(1, 100)),
        (None, None),
    ]
    sharded_df = assign_shards(
        create_small_df(spark, points, "source string, load long"),
        ["source"],
        5,
        weight="load",
    )
    shard_weights = [
        total for _, total in collect_rows(sharded_df.groupBy("shard").sum("load"))
    ]
    assert len(shard_weights) == 5 and all(
        abs(total - sum(shard_weights) / 5) <= 99 for total in shard_weights
    )


def test_written_shards_contain_every_row_exactly_once(spark, tmp_path):
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS)
    path = str(tmp_path / "shards")
    bounds_df = write_shards(docs_df, path, ["source", "odd.name `x`"], 2)
    assert collect_rows(spark.read.parquet(path).drop("shard", "slot")) == collect_rows(
        docs_df.drop("shard")
    )
    assert sum(shard.n_rows for shard in bounds_df.collect()) == len(EDGE_CASE_ROWS)
