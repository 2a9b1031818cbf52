"""Skew-aware deduplication and joins that keep partitions balanced in the presence of hot keys."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termcast.functions.numbers import quoted
from termcast.session import configured, get_shuffle_partitions
from termcast.sources.scratch import materialize, create_small_df

MAX_BROADCAST_BYTES = 32 * 2**20
MAX_BROADCAST_KEYS = 500_000
MIN_ROWS_PER_TASK = 4_000
HOT_KEY_ROWS = 100_000
SMALL_TASK_BYTES = 8 * 2**20

# Only the most frequent keys are salted. Any other key holds under 1/10,000 of the rows and is joined unsalted.
MAX_SALTED_KEYS = 10_000

# Size each salt bucket at a fraction of a task, so load stays even when several hash to the same partition.
SALTS_PER_TASK = 8

_SAMPLES_PER_HOT_KEY = 200


def ensure_parallelism(df: DataFrame, key: str) -> DataFrame:
    """Repartition by `key` if there are fewer partitions than cores. Intended for small, compute-heavy inputs."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() >= parallelism
        else df.repartition(parallelism, key)
    )


def materialize_with_small_partitions(
    result: DataFrame, input_dfs: Sequence[DataFrame]
) -> DataFrame:
    """Materialize a high-cardinality aggregation of `input_dfs` (about one group per row) using small partitions.

    The aggregation's hash tables are many times larger than the compressed bytes a task reads. Partitions on both
    sides of the shuffle therefore have a small fixed size, and only the partition count grows with the input.
    """
    spark = result.sparkSession
    partition_size_conf = {
        "spark.sql.files.maxPartitionBytes": str(SMALL_TASK_BYTES),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(SMALL_TASK_BYTES),
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": str(
            SMALL_TASK_BYTES // 8
        ),
    }
    with configured(spark, partition_size_conf):
        num_partitions = max(
            get_shuffle_partitions(spark),
            sum(df.select("*").rdd.getNumPartitions() for df in input_dfs),
        )
        with configured(
            spark,
            {
                "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
                    num_partitions
                )
            },
        ):
            return materialize(result)


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the entire row with the highest values in the `order` columns.

    Spark plans this as a window group limit on both sides of the shuffle: each input partition emits only
    its top row per key, so a hot key's rows never all land in one task.
    """
    window = Window.partitionBy(*keys).orderBy(*(F.desc(column) for column in order))
    return (
        rows.withColumn("_rank", F.row_number().over(window))
        .filter("_rank = 1")
        .drop("_rank")
    )


def estimate_skew(rows: DataFrame, key_hash: Column) -> tuple[float, list[int]]:
    """Estimate the row count and the top hot-key hashes from a sample. Only accurate enough to choose a plan."""
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / HOT_KEY_ROWS)
    sample_count, hot_key_counts = _count_by_key(
        rows.sample(fraction, seed=0), key_hash, fraction * HOT_KEY_ROWS
    )
    return sample_count / fraction, list(hot_key_counts)


def skew_aware_join(
    fact_df: DataFrame, dim_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Left-join a fact table to a dimension table of any size with one row per key, salting hot keys.

    `fact_df` is first counted by the first join key, so it should be cheap to scan. If a value (including null)
    has more than `HOT_KEY_ROWS` rows, they are spread over several salt buckets, and only that value's dimension
    rows are replicated to each bucket. The result is evenly partitioned, ready for expensive per-row work.

    If `fact_df` is small, 8-byte hashes of its keys are broadcast to filter `dim_df`. Spark pushes that
    filter down to the scans, so a small batch of requests only processes the matching students' histories.
    """
    join_keys, key_hash = list(join_keys), F.xxhash64(
        F.col(join_keys[0]).cast(fact_df.select(join_keys[0]).schema[0].dataType)
    )
    total_rows, hot_key_counts = _count_by_key(fact_df, key_hash, HOT_KEY_ROWS)
    if total_rows <= MAX_BROADCAST_KEYS:
        dim_df = dim_df.filter(key_hash.isin(F.broadcast(fact_df.select(key_hash))))

    num_partitions = min(
        get_shuffle_partitions(fact_df.sparkSession),
        1 + total_rows // MIN_ROWS_PER_TASK,
    )
    rows_per_salt = total_rows / num_partitions / SALTS_PER_TASK
    if salt_counts := {
        key: math.ceil(count / rows_per_salt)
        for key, count in hot_key_counts.items()
        if count > rows_per_salt
    }:
        fact_df, dim_df = _salt_join_inputs(fact_df, dim_df, key_hash, salt_counts)
        join_keys.append("_salt")
    return (
        fact_df.repartition(num_partitions, *join_keys)
        .join(dim_df, join_keys, "left")
        .drop("_salt")
    )


def _count_by_key(
    df: DataFrame, key_hash: Column, hot_key_threshold: float
) -> tuple[int, dict[int, int]]:
    """Return the total row count and the row counts of the top hot keys by hash, in a single pass."""
    counts_df = df.groupBy(key_hash.alias("key")).count()
    hot_counts_df = counts_df.withColumn(
        "key", F.when(F.col("count") > hot_key_threshold, F.col("key"))
    )
    # The rollup has two rows besides the hot keys: one for all other keys combined and one for the grand total.
    top_counts = (
        hot_counts_df.rollup("key")
        .agg(F.sum("count").alias("rows"))
        .orderBy(F.desc("rows"))
        .take(MAX_SALTED_KEYS + 2)
    )
    return top_counts[0].rows if top_counts else 0, {
        key: count for key, count in top_counts if key is not None
    }


def _salt_join_inputs(
    fact_df: DataFrame, dim_df: DataFrame, key_hash: Column, salt_counts: dict[int, int]
) -> tuple[DataFrame, DataFrame]:
    """Assign each fact row one of its key's `_salt` values, and replicate each dimension row across all of them."""
    salt_counts_df = F.broadcast(
        create_small_df(
            fact_df.sparkSession, salt_counts.items(), "_key bigint, _salts bigint"
        )
    )

    def with_salt(rows: DataFrame, salt: Column) -> DataFrame:
        joined_df = (
            rows.withColumn("_key", key_hash)
            .join(salt_counts_df, "_key", "left")
            .fillna({"_salts": 1})
        )
        return joined_df.withColumn("_salt", salt).drop("_key", "_salts")

    # Use a hash rather than a random number so the salt is deterministic across task retries.
    fact_salt = F.pmod(
        F.xxhash64(*map(quoted, fact_df.columns), F.spark_partition_id()),
        F.col("_salts"),
    )
    dim_salt = F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
    return with_salt(fact_df, fact_salt), with_salt(dim_df, dim_salt)


def join_summary(
    fact_df: DataFrame, summary_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Left-join a precomputed summary with one row per key, such as medians per cohort.

    Summaries are usually tiny and their join keys heavily skewed. The summary is broadcast if its measured
    size is within `MAX_BROADCAST_BYTES`; otherwise the join is salted.
    """
    size_bytes = (
        summary_df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    )
    if size_bytes <= MAX_BROADCAST_BYTES:
        return fact_df.join(F.broadcast(summary_df), list(join_keys), "left")
    return skew_aware_join(fact_df, summary_df, join_keys)
