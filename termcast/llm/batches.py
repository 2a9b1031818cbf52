"""Helpers for processing text in size-bounded slices, since Spark's Arrow batches can reach tens of megabytes."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

Batch = TypeVar("Batch", pa.Array, pa.RecordBatch)

SLICE_SIZE = 2**20


def iter_slices(
    batches: Iterable[Batch], slice_size: int = SLICE_SIZE, by: str | None = None
) -> Iterator[Batch]:
    """Split arrays, or record batches measured on column `by`, into slices of about `slice_size` bytes or list items.

    Values are never split, so a slice exceeds `slice_size` by at most the size of its last value.
    """
    for batch in batches:
        values = batch[by] if by else batch
        length_fn = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        sizes = length_fn(values).fill_null(0).to_numpy()
        slice_ids = (np.cumsum(sizes) - sizes) // slice_size
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(batch)]
        ):
            yield batch.slice(start, end - start)


def map_slices(
    values: Column,
    func: Callable[[Iterator[pa.Array]], Iterator[pa.Array]],
    ddl: str,
    slice_size: int = SLICE_SIZE,
) -> Column:
    """Apply `func` as an Arrow UDF, without a shuffle. It is called once per task and yields one array per slice."""

    @F.arrow_udf(ddl)
    def converted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from func(iter_slices(batches, slice_size))

    # Mark the UDF nondeterministic so the optimizer doesn't inline it into filters and evaluate it again.
    return converted.asNondeterministic()(values)


def lengths_to_offsets(lengths: Iterable[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), dtype=bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start
