"""Micro-batch processing helpers with idempotent writes."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from termcast.session import configured

STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"

# Without a watermark, state is unbounded. Keep it on disk and checkpoint only each batch's changes.
_ROCKSDB_STATE_SETTINGS = {
    STATE_PROVIDER: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def for_each_batch(
    stream_df: DataFrame,
    handler: Callable[[DataFrame, int], None],
    folder: str,
    every: str | None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch's new or updated rows to `handler`, which must be idempotent.

    `every` is a trigger interval such as "1 minute"; with None, the query processes the available data and stops.
    State is kept in RocksDB unless the session configures another state store provider.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", f"{folder}/checkpoint"
    )
    spark = stream_df.sparkSession
    with configured(
        spark,
        {
            name: spark.conf.get(name, value)
            for name, value in _ROCKSDB_STATE_SETTINGS.items()
        },
    ):
        return writer.trigger(**trigger).foreachBatch(handler).start()


def deduplicate_within_arrow_batches(rows: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch, without state or a shuffle.

    Streaming `dropDuplicates` does no map-side aggregation, so all copies of a row would be shuffled to one task.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return rows.mapInArrow(deduplicate, rows.schema.toNullable())


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within a micro-batch and unpersist it on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def append_batch(rows: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Append a micro-batch to a Parquet table and read it back. A replayed batch overwrites its own partition."""
    partition_path = f"{path}/batch={batch_id}"
    rows.write.parquet(partition_path, mode="overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(partition_path)


def read_appended(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).drop("batch")
