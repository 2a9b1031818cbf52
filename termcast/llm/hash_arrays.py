"""Sums aggregated by 64-bit hash, shuffled by Spark and stored as sorted arrays that workers memory-map.

A table is sharded by the top bits of the hash, with one Arrow file per shard. The next 16 bits select a bucket
(cell) in the shard's directory, and only the bits after them (the tail) are stored. Value rows are
dictionary-encoded, since most n-grams share the same few counts.

Hashes are packed into binary blocks, one per input slice and shard, to minimize shuffle overhead.
"""

import os
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise
from urllib.parse import quote, urlsplit

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from termcast.llm.batches import run_start_mask, lengths_to_offsets, iter_slices
from termcast.llm.rows import with_surrogate_key
from termcast.llm.words import extend_ngram_hashes
from termcast.session import configured
from termcast.sources.task_files import resolve_filesystem, whole_file

CELL_BITS = 16

# Maximum combined size of the tables that every worker memory-maps. Above this, lookups use a shuffle.
MAX_MAPPED_BYTES = 16 * 2**30

TEXT_BYTES_PER_SLICE = 2**21

BLOCK_SCHEMA = "shard int, hashes binary, values binary"


@dataclass(frozen=True)
class ShardedHashTable:
    """Storage location and shard layout of a hash table.

    Attributes:
        folder: a URI that both Spark and PyArrow can open.
        width: the number of values per hash.
        tail_bits: 64 compares full hashes; 32 gives a false positive rate of about 1 in 10 ** 8.
        n_bytes: the total size of the shard files, set after writing.
        copied: whether Spark has distributed a copy to each executor.
    """

    folder: str
    shard_bits: int
    width: int
    tail_bits: int = 32
    n_bytes: int = 0
    copied: bool = False

    def shard_of(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> 1 >> (63 - self.shard_bits)).astype(
            np.min_scalar_type(2**self.shard_bits)
        )

    def place_of(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the bucket index and tail of each hash within its shard."""
        remaining_bits = hashes << self.shard_bits
        tails = (remaining_bits << CELL_BITS >> (64 - self.tail_bits)).astype(
            f"uint{self.tail_bits}"
        )
        return (remaining_bits >> (64 - CELL_BITS)).view(np.int64), tails

    def file_of(self, shard: int) -> tuple[fs.FileSystem, str]:
        if self.copied:
            return fs.LocalFileSystem(), os.path.join(
                SparkFiles.get(os.path.basename(self.folder)), f"{shard}.arrow"
            )
        return resolve_filesystem(f"{self.folder}/{shard}.arrow")

    def blocks(
        self, hashes: np.ndarray, values: Sequence[np.ndarray]
    ) -> pa.RecordBatch:
        """Sum each value array by hash and return the partial sums as `BLOCK_SCHEMA` rows."""
        order = np.argsort(hashes)
        run_starts = np.flatnonzero(run_start_mask(hashes := hashes[order]))
        sums = np.column_stack(
            [
                np.add.reduceat(column[order], run_starts, dtype=np.float64)
                for column in values
            ]
        )
        return _pack_blocks(
            self.shard_of(hashes[run_starts]), hashes=hashes[run_starts], values=sums
        )


def write_aggregated_shards(
    table: ShardedHashTable,
    blocks_df: DataFrame,
    finalize: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]],
) -> tuple[ShardedHashTable, list[int]]:
    """Sum the blocks by hash and write each shard file atomically from a single task.

    `finalize` converts a shard's sums (one row per hash) into the values to store and a vector of integer
    statistics. Returns the written table and the element-wise totals of those statistics across shards.
    """
    spark = blocks_df.sparkSession

    def write_shard(group: pa.Table) -> pa.Table:
        hashes = _concat_blocks(group["hashes"], np.uint64)
        order = np.argsort(hashes)
        buckets, tails = table.place_of(hashes[order])
        starts = np.flatnonzero(run_start_mask(buckets) | run_start_mask(tails))
        partial_sums = _concat_blocks(group["values"], np.float64).reshape(
            -1, table.width
        )
        values, stats = finalize(
            np.array(
                [np.add.reduceat(column[order], starts) for column in partial_sums.T]
            ).T
        )
        n_bytes = _write_shard(
            *table.file_of(group["shard"][0].as_py()),
            buckets[starts],
            tails[starts],
            values,
        )
        return pa.table(
            {
                "place": np.arange(len(stats) + 1),
                "amount": np.array([n_bytes, *stats], np.int64),
            }
        )

    shards_df = spark.range(2**table.shard_bits).selectExpr(
        "int(id) AS shard", "X'' AS hashes", "X'' AS values"
    )
    stats_df = (
        blocks_df.unionByName(shards_df)
        .groupBy("shard")
        .applyInArrow(write_shard, "place long, amount long")
    )
    with configured(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        n_bytes, *totals = (
            total
            for _, total in sorted(stats_df.groupBy("place").sum("amount").collect())
        )
    return replace(table, n_bytes=n_bytes), totals


def _write_shard(
    store: fs.FileSystem,
    path: str,
    buckets: np.ndarray,
    tails: np.ndarray,
    values: np.ndarray,
) -> int:
    row_hashes = np.zeros(len(values), dtype=np.uint64)
    for column in values.T:
        row_hashes = extend_ngram_hashes(row_hashes, column.view(np.uint64))
    encoded = pa.array(row_hashes).dictionary_encode()
    codes = encoded.indices.to_numpy().astype(
        np.min_scalar_type(len(encoded.dictionary))
    )
    unique_indices = np.empty(len(encoded.dictionary), dtype=np.int64)
    unique_indices[codes] = np.arange(len(codes))

    directory = lengths_to_offsets(
        np.bincount(buckets, minlength=2**CELL_BITS)
    ).astype(np.int32)
    arrays = {
        "directory": directory,
        "tails": tails,
        "codes": codes,
        "rows": values[unique_indices].ravel(),
    }
    batch = pa.record_batch(
        {
            name: pa.ListArray.from_arrays([0, len(array)], array)
            for name, array in arrays.items()
        }
    )
    with whole_file(store, path) as stream, pa.ipc.new_file(
        stream, batch.schema
    ) as writer:
        writer.write(batch)
    return batch.nbytes


class _ShardReader:
    """Reader for one shard file. Local files are memory-mapped; remote files are read into memory."""

    def __init__(self, table: ShardedHashTable, shard_id: int) -> None:
        store, path = table.file_of(shard_id)
        with (
            pa.memory_map(path)
            if isinstance(store, fs.LocalFileSystem)
            else store.open_input_file(path)
        ) as file:
            arrays = [
                column.values.to_numpy()
                for column in pa.ipc.open_file(file).get_batch(0)
            ]
        self._table = table
        self._directory, self._tails, self._codes, rows = arrays
        self._rows = rows.reshape(-1, table.width)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the value row for each hash, or zeros if it is missing, using a vectorized binary search."""
        if not len(self._tails):
            return np.zeros((len(hashes), self._table.width))
        buckets, tails = self._table.place_of(hashes)
        positions = self._directory.take(buckets).astype(np.int64)
        span = self._directory.take(buckets + 1) - positions
        for _ in range(int(span.max(initial=1) - 1).bit_length()):
            half = span >> 1
            positions += half * (
                self._tails.take(positions + half, mode="clip") <= tails
            )
            span -= half
        values = self._rows.take(self._codes.take(positions, mode="clip"), axis=0)
        values[(span == 0) | (self._tails.take(positions, mode="clip") != tails)] = 0
        return values


# Takes a batch of texts and returns the hashes to look up per table, plus a callback that builds output from results.
LookupRequestFn = Callable[
    [pa.RecordBatch], tuple[Sequence[np.ndarray], Callable[..., pa.RecordBatch]]
]


def map_with_lookups(
    df: DataFrame,
    tables: Sequence[ShardedHashTable],
    request_fn: LookupRequestFn,
    schema: str,
) -> DataFrame:
    """Map batches with a binary `text` column to rows of `schema`, using values looked up in `tables`."""
    if tables and sum(table.n_bytes for table in tables) > MAX_MAPPED_BYTES:
        return _map_with_shuffle_lookups(df, tables, request_fn, schema)
    tables = [_distribute_to_executors(df.sparkSession, table) for table in tables]

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        readers = [
            [_ShardReader(table, shard_id) for shard_id in range(2**table.shard_bits)]
            for table in tables
        ]
        for batch in iter_slices(batches, TEXT_BYTES_PER_SLICE, by="text"):
            lookup_hashes, build_output = request_fn(batch)
            yield build_output(*map(_lookup_in_shards, tables, readers, lookup_hashes))

    return df.mapInArrow(map_batches, schema)


def is_mounted(folder: str) -> bool:
    return urlsplit(folder).scheme == "file"


def _distribute_to_executors(
    spark: SparkSession, table: ShardedHashTable
) -> ShardedHashTable:
    if is_mounted(table.folder):
        return table
    spark.sparkContext.addFile(quote(table.folder, safe=":/@"), recursive=True)
    return replace(table, copied=True)


def _lookup_in_shards(
    table: ShardedHashTable, shards: Sequence[_ShardReader], hashes: np.ndarray
) -> np.ndarray:
    shard_ids = table.shard_of(hashes)
    order = np.argsort(shard_ids, kind="stable")
    bounds = pairwise(lengths_to_offsets(np.bincount(shard_ids)))
    values = np.vstack(
        [
            shard.find(hashes[order[start:end]])
            for shard, (start, end) in zip(shards, bounds)
        ]
    )
    inverse_order = np.empty_like(order)
    inverse_order[order] = np.arange(len(order))
    return values.take(inverse_order, axis=0)


def _map_with_shuffle_lookups(
    df: DataFrame,
    tables: Sequence[ShardedHashTable],
    request_fn: LookupRequestFn,
    schema: str,
) -> DataFrame:
    """Shuffle each slice's distinct hashes by shard, look them up, and cogroup the results with the slice."""

    def pack_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_slices(batches, TEXT_BYTES_PER_SLICE, by="text"):
            yield pa.record_batch(
                {
                    "rows": pa.ListArray.from_arrays(
                        [0, len(batch)], batch.to_struct_array()
                    )
                }
            )

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, slice_id in (
            row for batch in batches for row in zip(batch["rows"], batch["serial"])
        ):
            for table_index, hashes in enumerate(
                request_fn(pa.RecordBatch.from_struct_array(rows.values))[0]
            ):
                unique_hashes = np.unique(hashes)
                requests = _pack_blocks(
                    tables[table_index].shard_of(unique_hashes), data=unique_hashes
                )
                requests = requests.append_column(
                    "table", pa.repeat(table_index, len(requests))
                )
                yield requests.append_column(
                    "serial", pa.repeat(slice_id, len(requests))
                )

    def run_lookups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_key, reader = None, None
        for batch in iter_slices(batches, by="data"):
            blocks = batch.to_pylist()
            for block in blocks:
                if current_key != (shard_key := (block["table"], block["shard"])):
                    current_key = shard_key
                    reader = _ShardReader(tables[block["table"]], block["shard"])
                block["data"] = reader.find(
                    np.frombuffer(block["data"], np.uint64)
                ).tobytes()
            yield pa.RecordBatch.from_pylist(blocks, batch.schema)

    def merge_responses(packed_slice: pa.Table, responses: pa.Table) -> pa.Table:
        lookup_hashes, build_output = request_fn(
            pa.RecordBatch.from_struct_array(packed_slice["rows"][0].values)
        )
        results = []
        for table_index, (table, hashes) in enumerate(zip(tables, lookup_hashes)):
            blocks = responses.filter(
                responses["table"].to_numpy() == table_index
            ).sort_by("shard")
            values = _concat_blocks(blocks["data"], np.float64).reshape(-1, table.width)
            results.append(values[np.unique(hashes, return_inverse=True)[1]])
        return pa.Table.from_batches([build_output(*results)])

    packed_df = with_surrogate_key(
        df.mapInArrow(pack_slices, f"rows array<{df.schema.simpleString()}>")
    )
    requests_df = packed_df.mapInArrow(
        build_requests, "shard int, data binary, table long, serial long"
    )
    responses_df = requests_df.repartition("table", "shard").sortWithinPartitions(
        "table", "shard"
    )
    responses_df = responses_df.mapInArrow(
        run_lookups, requests_df.schema
    ).withColumnRenamed("serial", "asker")
    return (
        packed_df.groupBy("serial")
        .cogroup(responses_df.groupBy("asker"))
        .applyInArrow(merge_responses, schema)
    )


def _pack_blocks(shards: np.ndarray, **arrays: np.ndarray) -> pa.RecordBatch:
    """Build one row per run of equal shard IDs, with the matching slice of each array as a binary column."""
    starts = np.flatnonzero(run_start_mask(shards))
    columns = {"shard": shards[starts].astype(np.int32)}
    for name, array in arrays.items():
        offsets = pa.array(
            np.append(starts, len(array)) * array[:1].nbytes, pa.int32()
        ).buffers()[1]
        columns[name] = pa.Array.from_buffers(
            pa.binary(), len(starts), [None, offsets, pa.py_buffer(array.ravel())]
        )
    return pa.record_batch(columns)


def _concat_blocks(blocks: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(block.as_buffer() for block in blocks), dtype=kind)
