"""Locate Parquet or CSV input tables and conform them to their declared schemas."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyarrow.fs import FileSelector
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termcast.sources import files
from termcast.sources.csv_files import read_csv
from termcast.sources.schemas import UPLOADS, Table, require_columns
from termcast.sources.scratch import materialize, create_small_df
from termcast.sources.task_files import resolve_filesystem


@dataclass(frozen=True)
class Inputs:
    """Input locations and read options for a job.

    Tables are read from `<folder>/<name>.parquet` or `<folder>/<name>.csv`, each a file or a directory,
    unless `paths` overrides the location.

    Attributes:
        feature_store: path to a precomputed feature table, used instead of rebuilding the panel and features.
        upload_files: path to an adviser's CSV file, or a directory of them, used instead of the `uploads` table.
        multiline_csv: set to False only if no CSV value contains a line break, so Spark can split large files.
        files_per_batch: maximum number of files per micro-batch when a table is read as a stream.
    """

    folder: str
    paths: Mapping[str, str] = field(default_factory=dict)
    feature_store: str | None = None
    upload_files: str | None = None
    multiline_csv: bool = True
    files_per_batch: int = 1000

    def locate(self, spark: SparkSession, table: Table) -> str:
        if table.name in self.paths:
            candidates = [self.paths[table.name].rstrip("/")]
        else:
            candidates = [
                f"{self.folder.rstrip('/')}/{table.name}.{extension}"
                for extension in ("parquet", "csv")
            ]
        for path in candidates:
            if files.exists(spark, path):
                return path
        raise FileNotFoundError(f"Missing input file: {' or '.join(candidates)}")


def _is_csv(path: str) -> bool:
    return path.lower().endswith((".csv", ".csv.gz"))


def read_table(spark: SparkSession, inputs: Inputs, table: Table) -> DataFrame:
    """Read a table with exactly its declared columns. Raise if the file or a required column is missing.

    CSV is eagerly converted to Parquet, so it is parsed only once, a malformed file fails the job
    early, and generated row IDs are stable across consumers.
    """
    path = inputs.locate(spark, table)
    try:
        if not _is_csv(path):
            return _conform_to_schema(spark.read.parquet(path), table, path)
        return materialize(
            _conform_to_schema(
                read_csv(spark, path, table, inputs.multiline_csv), table, path
            )
        )
    except (PySparkException, Py4JJavaError) as error:
        raise OSError(f"Unreadable input file {path}: {_first_line(error)}") from error


def _first_line(error: Exception) -> str:
    message = (
        error.java_exception.getMessage() if isinstance(error, Py4JJavaError) else error
    )
    return str(message).partition("\n")[0]


def read_upload_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each file at or under `path` as an `uploads` row with default settings and a path hash as its ID.

    Tasks open the files directly because Spark's readers skip empty files and names like `_b.csv`.
    """
    uri = files.qualify_path(spark, path)
    file_system, root = resolve_filesystem(uri)
    root_info = file_system.get_file_info(root)
    entries = (
        [root_info]
        if root_info.is_file
        else file_system.get_file_info(FileSelector(root, recursive=True))
    )
    file_metadata = [
        (entry.path, entry.base_name, entry.mtime) for entry in entries if entry.is_file
    ]

    @F.arrow_udf("string")
    def read_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        task_file_system, _ = resolve_filesystem(uri)
        for file_path in (
            file_path for batch in batches for file_path in batch.to_pylist()
        ):
            with task_file_system.open_input_stream(file_path) as stream:
                yield pa.array([stream.read().decode(errors="replace")])

    files_df = create_small_df(
        spark, file_metadata, "path string, file_name string, received_at timestamp"
    )
    derived_columns = {
        "upload_id": F.shiftrightunsigned(F.xxhash64("path"), 1),
        "csv_text": read_text("path"),
    }
    return _conform_to_schema(files_df.withColumns(derived_columns), UPLOADS, path)


def stream_table(spark: SparkSession, inputs: Inputs, table: Table) -> DataFrame:
    """Stream Parquet files from the table's directory using its declared schema."""
    reader = spark.readStream.schema(table.ddl).option(
        "maxFilesPerTrigger", inputs.files_per_batch
    )
    return reader.parquet(inputs.locate(spark, table))


def _conform_to_schema(df: DataFrame, table: Table, path: str) -> DataFrame:
    """Cast to the declared types. Generate a missing row ID in file order; fill other missing columns with null."""
    require_columns(df, table.required, path)
    existing_columns = {name.lower() for name in df.columns}

    def source_expr(column: str) -> str:
        if column in existing_columns:
            return column
        return "monotonically_increasing_id()" if column == table.row_id else "NULL"

    return df.selectExpr(
        *(
            f"CAST({source_expr(name)} AS {dtype}) AS {name}"
            for name, dtype in table.types.items()
        )
    )
