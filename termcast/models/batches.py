"""Helpers for running NumPy code on a DataFrame: per-row values, global sums and cached multi-pass iteration.

All process one Arrow batch at a time, so memory use doesn't grow with partition size. A batch is an
array of doubles with one row per input column, or per element of a fixed-length array column.
Inputs must not contain nulls.
"""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def with_batch_columns(
    rows: DataFrame,
    inputs: Sequence[Column],
    function: Callable[[np.ndarray], Sequence[np.ndarray]],
    ddl: str,
) -> DataFrame:
    """Add the columns declared in `ddl`. `function` returns one array per column, in the input batch's layout."""
    schema = StructType.fromDDL(ddl)

    @F.arrow_udf(schema)
    def compute_batch(*columns: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            [_to_arrow_array(result) for result in function(_stack_columns(columns))],
            schema.names,
        )

    # Mark the UDF nondeterministic so the optimizer doesn't inline it into filters and evaluate it again.
    struct_df = rows.withColumn(
        "_computed", compute_batch.asNondeterministic()(*inputs)
    )
    return struct_df.withColumns(
        {name: F.col("_computed")[name] for name in schema.names}
    ).drop("_computed")


def once_per_distinct_row(
    function: Callable[[np.ndarray], Sequence[np.ndarray]],
) -> Callable:
    """Wrap an expensive function for `with_batch_columns` so that duplicate rows in a batch are computed once."""

    def wrapper(columns: np.ndarray) -> list[np.ndarray]:
        row_bytes = (
            np.ascontiguousarray(columns.T)
            .view(f"V{columns.itemsize * len(columns)}")
            .ravel()
        )
        _, unique_idx, inverse_idx = np.unique(
            row_bytes, return_index=True, return_inverse=True
        )
        return [
            result.take(inverse_idx, axis=-1)
            for result in function(columns.take(unique_idx, axis=1))
        ]

    return wrapper


def sum_batch_vectors(
    rows: DataFrame, function: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """Sum the vectors that `function` produces across all batches, returning rows of `position` and `total`."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            function(_stack_columns(batch.columns))
            for batch in batches
            if batch.num_rows
        )
        if np.ndim(total):
            yield pa.record_batch(
                {"position": np.arange(len(total), dtype=np.int32), "part": total}
            )

    renamed_df = rows.toDF(*(f"column{i}" for i in range(len(rows.columns))))
    partial_sums_df = renamed_df.mapInArrow(sum_partition, "position int, part double")
    return partial_sums_df.groupBy("position").agg(F.sum("part").alias("total"))


def collect_sum(
    rows: DataFrame, function: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Collect the result of `sum_batch_vectors`. Only one vector reaches the driver, regardless of partition count."""
    return np.array(
        [total for _, total in sorted(sum_batch_vectors(rows, function).collect())]
    )


@contextmanager
def cached_batches(
    rows: DataFrame, prepare: Callable[[np.ndarray], np.ndarray]
) -> Iterator[RDD]:
    """Apply `prepare` to each batch and cache the results on the executors, so multiple passes convert rows once."""

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.record_batch(
                    {"batch": [pickle.dumps(prepare(_stack_columns(batch.columns)))]}
                )

    renamed_df = rows.toDF(*(f"column{i}" for i in range(len(rows.columns))))
    prepared_rdd = renamed_df.mapInArrow(serialize_batches, "batch binary").rdd.map(
        lambda row: pickle.loads(row.batch)
    )
    try:
        yield prepared_rdd.persist(StorageLevel.MEMORY_AND_DISK)
    finally:
        prepared_rdd.unpersist()


def _stack_columns(columns: Iterable[pa.Array]) -> np.ndarray:
    arrays = [
        (
            column.flatten().to_numpy().reshape(len(column), -1).T
            if pa.types.is_list(column.type)
            else column.to_numpy()
        )
        for column in columns
    ]
    return np.ascontiguousarray(np.vstack(arrays), dtype=float)


def _to_arrow_array(result: np.ndarray) -> pa.Array:
    if result.ndim == 1:
        return pa.array(result)
    length, n_rows = result.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * length, result.T.ravel()
    )
