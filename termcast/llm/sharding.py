"""Shard rows along a Hilbert curve, using only built-in Spark operations.

Rows that are close on the curve are close in every dimension. Each contiguous range of the curve therefore covers a
small bounding box of the metadata, and a filter on any dimension can skip most files using min/max statistics.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termcast.functions.numbers import quoted
from termcast.llm.rows import with_surrogate_key, row_identity, join_full_rows
from termcast.operators.ordering import with_exclusive_cumsum
from termcast.session import map_concurrently
from termcast.sources.scratch import keeps_only_result, materialize, scratch_scope

HILBERT_BITS = 8
MAX_SHARDS = 10**6


@keeps_only_result
def assign_shards(
    rows: DataFrame,
    dimensions: Sequence[str],
    n_shards: int,
    weight: str | None = None,
    bits: int = HILBERT_BITS,
) -> DataFrame:
    """Add or replace `curve_index`, `shard` and `slot`, the consecutive row number within a shard.

    Shards are contiguous ranges of the curve. Their row counts differ by at most one; with a `weight`, each shard's
    total differs from the mean by at most the largest row weight. Nulls sort first. Rows in the same cell, including
    duplicates, are ordered by a row hash and may be split across shards. Empty input returns no rows. All columns
    go through a sort, so drop long text columns first, as `write_shards` does.

    Args:
        dimensions: columns of any orderable type.
        weight: an integer column, such as size in bytes. Nulls and values below 1 count as 1.
        bits: each dimension is quantized into 2 ** bits cells.
    """
    if not (
        1 <= n_shards <= MAX_SHARDS
        and 1 <= bits <= 16
        and 1 <= bits * len(dimensions) <= 63
    ):
        raise ValueError(
            f"There must be 1 to {MAX_SHARDS} shards, 1 to 16 bits per dimension and 1 to 63 in all"
        )
    axes = [f"axis{i}" for i in range(len(dimensions))]
    row_weight = F.greatest(
        F.col(quoted(weight)) if weight else F.lit(1), F.lit(1)
    ).cast("long")
    points = with_surrogate_key(
        rows.select(F.struct("*"), row_weight, *map(quoted, dimensions)).toDF(
            "row", "load", *axes
        )
    )
    n_rows, total_weight = points.agg(F.count("*"), F.sum("load")).first()

    cells = map_concurrently(
        rows.sparkSession,
        lambda axis: _quantize_by_rank(points, axis, n_rows, bits),
        axes,
    )
    indexed_df = with_hilbert_index(
        points.withColumns(dict(zip(axes, cells))), axes, bits
    )
    indexed_df = materialize(indexed_df.withColumn("tie", F.xxhash64(F.to_json("row"))))
    cumulative_df = with_exclusive_cumsum(
        indexed_df,
        ["curve_index", "tie", "serial"],
        {"before": F.col("load"), "place": F.lit(1)},
    )

    midpoint_shard_sql = f"(2 * CAST(before AS DECIMAL(20)) + load) * {n_shards} div {2 * (total_weight or 1)}"
    sharded_df = materialize(
        cumulative_df.withColumn("shard", F.expr(midpoint_shard_sql).cast("int"))
    )
    shard_offsets = sharded_df.groupBy("shard").agg(F.min("place").alias("first_place"))
    output_exprs = {
        "curve_index": "curve_index",
        "shard": "shard",
        "slot": "place - first_place",
    }
    input_cols = [
        F.col("row")[name].alias(name)
        for name in rows.columns
        if name.lower() not in output_exprs
    ]
    joined_df = sharded_df.join(F.broadcast(shard_offsets), "shard")
    return joined_df.select(
        *input_cols, *(F.expr(expr).alias(name) for name, expr in output_exprs.items())
    )


def write_shards(
    docs: DataFrame, path: str, dimensions: Sequence[str], n_shards: int
) -> DataFrame:
    """Write documents as Parquet to the new directory `path`, in `shard=N` partitions with about equal text bytes.

    Files are in curve order, and a large shard is written by multiple tasks. Returns the `shard_bounds`.
    """
    spark = docs.sparkSession
    axes = {f"dimension{i}": F.col(quoted(name)) for i, name in enumerate(dimensions)}
    size = (F.octet_length("text") + 1).alias("size")
    with scratch_scope(spark):
        metadata_df = docs.select(
            *row_identity(docs),
            size,
            *(column.alias(name) for name, column in axes.items()),
        )
        sharded_df = join_full_rows(
            docs,
            assign_shards(metadata_df, list(axes), n_shards, "size"),
            adding=["shard", "slot"],
        )
        sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)
    return shard_bounds(spark.read.schema(sharded_df.schema).parquet(path), dimensions)


def shard_bounds(sharded_df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return per-shard statistics for data skipping: `n_rows`, and `min_` and `max_` columns for each dimension."""
    agg_funcs = {"min": F.min, "max": F.max}
    bounds = [
        agg_func(quoted(name)).alias(f"{prefix}_{name}")
        for name in dimensions
        for prefix, agg_func in agg_funcs.items()
    ]
    return sharded_df.groupBy("shard").agg(F.count("*").alias("n_rows"), *bounds)


def _quantize_by_rank(points: DataFrame, axis: str, n_rows: int, bits: int) -> Column:
    """Map each value to a cell by its midrank, so that cells have roughly equal row counts regardless of skew."""
    value_counts = materialize(points.groupBy(axis).count())
    ranked_df = with_exclusive_cumsum(value_counts, [axis], {"before": F.col("count")})
    cell = F.expr(f"(2 * before + count) * {2**bits} div {2 * max(n_rows, 1)}").alias(
        "cell"
    )
    cell_bounds = sorted(
        ranked_df.groupBy(cell).agg(F.min_by(axis, "before")).collect()
    )
    cell_ids = F.lit([cell_id for cell_id, _ in cell_bounds]).cast("array<bigint>")
    lower_bounds = F.array(
        *(F.lit(value).cast(points.schema[axis].dataType) for _, value in cell_bounds)
    )

    def binary_search_step(index: Column, step: Column) -> Column:
        return F.when(
            F.get(lower_bounds, index + step) <= F.col(axis), index + step
        ).otherwise(index)

    return F.get(
        cell_ids,
        F.aggregate(
            F.lit([1 << level for level in reversed(range(bits))]),
            F.lit(0),
            binary_search_step,
        ),
    )


def with_hilbert_index(points: DataFrame, axes: Sequence[str], bits: int) -> DataFrame:
    """Replace coordinates below 2 ** bits with their Hilbert `curve_index` (Skilling, 2004).

    Each step is a separate projection. Whole-stage codegen fuses them into one loop, whereas a single nested
    expression would double in size with every step.
    """
    first_axis = F.col(axes[0])
    for level in reversed(range(1, bits)):
        low_mask = (1 << level) - 1
        for axis in axes:
            should_invert = F.getbit(axis, F.lit(level)) == 1
            swap_mask = first_axis.bitwiseXOR(F.col(axis)).bitwiseAND(low_mask)
            updates = {
                axis: F.col(axis).bitwiseXOR(
                    F.when(should_invert, 0).otherwise(swap_mask)
                )
            }
            updates[axes[0]] = first_axis.bitwiseXOR(
                F.when(should_invert, low_mask).otherwise(swap_mask)
            )
            points = points.withColumns(updates)

    interleaved_bits = [
        F.getbit(axis, F.lit(level)).cast("long")
        for level in range(bits)
        for axis in reversed(axes)
    ]
    gray_code = sum(
        F.shiftleft(bit, position) for position, bit in enumerate(interleaved_bits)
    )
    points = points.withColumn("curve_index", gray_code).drop(*axes)
    for shift in (1, 2, 4, 8, 16, 32):
        points = points.withColumn(
            "curve_index",
            F.col("curve_index").bitwiseXOR(F.shiftright("curve_index", shift)),
        )
    return points
