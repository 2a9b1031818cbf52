"""Exact deduplication using Grace hash partitioning.

Records are written to spill files and hashed into buckets. Buckets that fit the memory budget are deduplicated in an
open-addressing hash table that compares full contents; oversized buckets are spilled and repartitioned with a new
hash. Duplicates are pre-aggregated before each spill, so a heavily skewed group shrinks at every recursion level
instead of landing in a single task.
"""

import math
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from termcast.llm.batches import iter_slices
from termcast.llm.columns import WHITE_SPACE, text_or_empty
from termcast.llm.rows import with_surrogate_key, row_identity, join_full_rows
from termcast.session import get_shuffle_partitions
from termcast.sources.scratch import keeps_only_result, materialize

TABLE_BYTES = 16 * 2**20

# Estimated hash table overhead per record, excluding its content.
RECORD_BYTES = 512

# Upper bound on the average number of records per salt value in an oversized bucket.
RECORDS_PER_SALT = 256

BUCKETS_PER_TASK = 8


class DedupHashTable:
    """Open-addressing hash table with linear probing that merges records with identical content.

    The digest only determines the initial slot. The first entry's content doesn't count against the memory budget,
    so a text larger than the budget can still be merged with its duplicates.
    """

    def __init__(self, budget: int) -> None:
        self.entries: list[dict] = []
        self._room = budget
        self._slots: list[dict | None] = [None] * (2 * (budget // RECORD_BYTES + 1))

    @property
    def is_full(self) -> bool:
        return self._room < 0

    def add(self, record: dict) -> None:
        """Insert the record or merge it into the matching entry, keeping the lowest `rank` first in `members`."""
        slot = int(record["digest"][:15], 16) % len(self._slots)
        while (entry := self._slots[slot]) is not None and entry["content"] != record[
            "content"
        ]:
            slot = (slot + 1) % len(self._slots)
        self._room -= RECORD_BYTES
        if entry is None:
            self._room -= len(record["content"]) if self.entries else 0
            self._slots[slot] = {**record, "members": [record["member"]]}
            self.entries.append(self._slots[slot])
            return
        members = entry["members"]
        members.append(record["member"])
        entry["group_size"] += record["group_size"]
        if tuple(record["rank"].values()) < tuple(entry["rank"].values()):
            entry["rank"] = record["rank"]
            members[0], members[-1] = members[-1], members[0]


@keeps_only_result
def exact_duplicates(docs: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """Group texts that are identical after removing ASCII whitespace, and flag one row per group to keep.

    Returns `doc_id`, `keep_id`, `group_size`, `kept`, `text_sha256` (of the text without whitespace) and `row_hash`
    for every input row. The row with the most code points is kept, with ties broken by smallest id, nulls last.
    Among fully identical rows, only one is kept. Null, empty and blank texts form a single group. Other columns
    are used only to break remaining ties, and empty input produces empty output.

    Args:
        table_bytes: per-task memory budget for the hash table, excluding one text of any length.
    """
    if table_bytes < 2 * RECORD_BYTES:
        raise ValueError(f"table_bytes must be at least {2 * RECORD_BYTES}")
    content = reduce(
        lambda acc, char: F.replace(acc, F.lit(char)), WHITE_SPACE, text_or_empty()
    ).cast("binary")
    stripped_df = docs.select(
        *row_identity(docs),
        content.alias("content"),
        (-F.length(text_or_empty())).alias("shortness"),
    )
    records = stripped_df.select(
        F.struct("doc_id", "row_hash").alias("member"),
        "content",
        F.sha2("content", 256).alias("digest"),
        F.lit(1).cast("long").alias("group_size"),
        F.struct(
            "shortness", F.isnull("doc_id").alias("lacks_id"), "doc_id", "row_hash"
        ).alias("rank"),
    )
    return _resolve(records, table_bytes, level=0).select(
        "member.doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.col("digest").alias("text_sha256"),
        "member.row_hash",
    )


def drop_exact_duplicates(docs: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """Return the rows kept by `exact_duplicates`, with all their original columns."""
    return join_full_rows(docs, exact_duplicates(docs, table_bytes).where("kept"))


def _resolve(records: DataFrame, table_bytes: int, level: int) -> DataFrame:
    """Return each record's `member` with its group's deduplication result, recursing on oversized buckets."""
    spill_df = with_surrogate_key(
        _merge_duplicates(
            records.withColumn("bucket", F.lit(0)), table_bytes, with_content=True
        )
    )
    total_bytes = spill_df.agg(F.sum("cost")).first()[0] or 0
    n_buckets = max(
        math.ceil(2 * total_bytes / table_bytes),
        BUCKETS_PER_TASK * get_shuffle_partitions(records.sparkSession),
    )
    bucketed_df = spill_df.drop("members").withColumnRenamed("serial", "member")
    bucketed_df = bucketed_df.withColumn(
        "bucket", F.pmod(F.xxhash64("digest", F.lit(level)), n_buckets)
    )

    bucket_sizes_df = bucketed_df.groupBy("bucket").agg(
        F.sum("cost").alias("load"), F.count("*").alias("n_records")
    )
    oversized_df = materialize(
        bucket_sizes_df.where((F.col("load") > table_bytes) & (F.col("n_records") > 1))
    )
    in_budget_df = (
        bucketed_df.join(oversized_df, "bucket", "left_anti")
        .repartition("bucket")
        .sortWithinPartitions("bucket")
    )
    groups_df = _merge_duplicates(in_budget_df, table_bytes, with_content=False)
    results_df = _explode_members(
        groups_df.withColumns({"keep_id": F.col("rank.doc_id"), "kept": F.lit(True)})
    )

    if not oversized_df.isEmpty():
        salt = F.pmod(
            F.xxhash64("member"), F.ceil(F.col("n_records") / RECORDS_PER_SALT)
        )
        overflow_df = (
            bucketed_df.join(oversized_df, "bucket")
            .repartition("digest", salt)
            .sortWithinPartitions("digest")
        )
        results_df = results_df.unionByName(
            _resolve(overflow_df, table_bytes, level + 1)
        )
    keyed_results_df = results_df.drop("digest").withColumnRenamed("member", "serial")
    return _explode_members(
        spill_df.select("serial", "members", "digest").join(keyed_results_df, "serial")
    )


def _merge_duplicates(
    records: DataFrame, table_bytes: int, with_content: bool
) -> DataFrame:
    """Merge duplicates within each consecutive run of one `bucket`, flushing the hash table early only when full."""
    common_cols = ["digest", "group_size", "rank"]
    schema_df = records.select(
        F.array("member").alias("members"),
        *common_cols,
        F.lit(0).cast("long").alias("cost"),
        "content",
    )
    schema = (schema_df if with_content else schema_df.drop("content")).schema
    arrow_schema = to_arrow_schema(schema)

    def to_record_batch(table: DedupHashTable) -> pa.RecordBatch:
        rows = [
            {**entry, "cost": len(entry["content"]) + RECORD_BYTES}
            for entry in table.entries
        ]
        return pa.RecordBatch.from_pylist(rows, arrow_schema)

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = DedupHashTable(table_bytes)
        current_bucket = None
        for batch in iter_slices(batches, by="content"):
            for record in batch.to_pylist():
                if table.entries and (
                    table.is_full or record["bucket"] != current_bucket
                ):
                    yield to_record_batch(table)
                    table = DedupHashTable(table_bytes)
                current_bucket = record["bucket"]
                table.add(record)
        if table.entries:
            yield to_record_batch(table)

    return records.select("bucket", "member", "content", *common_cols).mapInArrow(
        merge_partition, schema
    )


def _explode_members(groups_df: DataFrame) -> DataFrame:
    """Propagate each group's result to its members. Only the first member can be flagged as `kept`."""
    members_df = groups_df.select(
        "digest",
        "keep_id",
        "group_size",
        "kept",
        F.posexplode("members").alias("place", "member"),
    )
    return members_df.withColumn("kept", F.col("kept") & (F.col("place") == 0)).drop(
        "place"
    )
