"""Write a job's tables, exports and reports to its output directory."""

import logging
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession

from termcast.domain import STUDENT_ID_COL
from termcast.session import get_shuffle_partitions
from termcast.sources import files
from termcast.sources.csv_files import write_csv
from termcast.sources.scratch import new_unique_path
from termcast.sources.task_files import resolve_filesystem, whole_file

log = logging.getLogger(__name__)


class Output:
    """Writes job outputs under fixed names in `folder`, which defaults to a new unique directory.

    A rerun overwrites the outputs of an earlier run. It fails if an output path exists but was not written
    by a job, so a misconfigured output directory can't destroy data.
    """

    def __init__(self, spark: SparkSession, folder: str | None, job: str):
        self.spark = spark
        self.folder = (folder or new_unique_path(spark, job)).rstrip("/")
        log.info("%s writes to %s", job, self.folder)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def _claim(self, name: str) -> str:
        """Reserve an output name with an ownership marker in `_written` and return the output path."""
        path = self.path(name)
        marker_path = self.path(f"_written/{name}")
        if not files.exists(self.spark, marker_path):
            if files.exists(self.spark, path):
                raise FileExistsError(
                    f"{path} is not the result of an earlier run, so it won't be replaced"
                )
            files.write_json(self.spark, marker_path, name)
        return path

    def table(self, name: str, df: DataFrame) -> DataFrame:
        """Write a Parquet table and read it back, so downstream steps don't recompute it."""
        df.write.parquet(self._claim(name), mode="overwrite")
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def csv(self, name: str, df: DataFrame) -> None:
        write_csv(df, self._claim(f"{name}.csv"), mode="overwrite", max_rows=0)

    def submission(self, forecasts_df: DataFrame) -> DataFrame:
        """Store the table `forecasts`, and export its student ids and `pred_` columns as `submission.csv`."""
        df = self.table("forecasts", forecasts_df)
        self.csv(
            "submission",
            df.select(
                STUDENT_ID_COL,
                *(name for name in df.columns if name.startswith("pred_")),
            ),
        )
        return df

    def text_files(
        self,
        name: str,
        df: DataFrame,
        key_col: str,
        sort_col: str,
        file_name: str,
        header: str = "",
    ) -> None:
        """Write `header` and the `line` column, ordered by `sort_col`, to `<name>/<key_col>=<value>/<file_name>`.

        Lines are streamed, so file size is not limited by memory. Files from earlier runs for other keys are kept.
        """
        output_uri = files.qualify_path(self.spark, self._claim(name))

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            file_system, root = resolve_filesystem(output_uri)
            rows = (
                row for batch in batches for row in zip(*batch.to_pydict().values())
            )
            for value, group in groupby(rows, key=itemgetter(0)):
                with whole_file(
                    file_system, f"{root}/{key_col}={value}/{file_name}"
                ) as file:
                    file.write(header.encode())
                    file.writelines(f"{line}\n".encode() for _, line in group)
            yield from ()

        # Opening files dominates the cost, not data size, so Spark must not coalesce small partitions.
        sorted_df = df.repartition(
            get_shuffle_partitions(self.spark), key_col
        ).sortWithinPartitions(key_col, sort_col)
        sorted_df.select(key_col, "line").mapInArrow(
            write_partition, "nothing int"
        ).collect()

    def model(self, name: str, model: MLWritable) -> str:
        """Save an MLlib model and return its path."""
        model.write().overwrite().save(self._claim(name))
        return self.path(name)

    def report(self, name: str, metrics: Any) -> None:
        """Log summary metrics and save them as JSON."""
        log.info("%s: %s", name, metrics)
        files.write_json(self.spark, self._claim(f"{name}.json"), metrics)
