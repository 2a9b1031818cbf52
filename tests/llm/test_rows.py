import pytest
from pyspark.sql import functions as F

from termcast.llm.rows import (
    with_surrogate_key,
    row_identity,
    salted_join,
    join_full_rows,
)
from termcast.sources.scratch import materialize
from tests.compare import collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df

pytestmark = pytest.mark.usefixtures("like_large_data")


def test_join_full_rows_preserves_rows_with_one_shuffle_per_side(spark, capsys):
    docs_df = materialize(make_documents_df(spark, EDGE_CASE_ROWS))
    joined_df = join_full_rows(
        docs_df, materialize(docs_df.select(*row_identity(docs_df)))
    )
    joined_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 2 and collect_rows(
        joined_df
    ) == collect_rows(docs_df)


def test_salted_join_spreads_hot_and_null_keys_across_partitions(spark):
    facts_df = with_surrogate_key(
        spark.range(30_000).selectExpr(
            "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
        )
    )
    lookup_df = spark.range(-1, 20_000).selectExpr(
        "nullif(id, -1) AS key", "id AS value"
    )
    joined_df = salted_join(facts_df, lookup_df, "key")
    assert (
        joined_df.filter("value <=> IF(key >= 20000, NULL, coalesce(key, -1))").count()
        == 30_000
    )
    partition_sizes = [
        size
        for _, size, _ in joined_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.max("value"))
        .collect()
    ]
    assert len(partition_sizes) == 8 and max(partition_sizes) < 10_000
