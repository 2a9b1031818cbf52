"""Materialize intermediate results on shared storage so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from termcast.sources import files

_scope_folders: ContextVar[list[str]] = ContextVar("folders_of_scope")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="termcast-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a path under the checkpoint directory that is unique across runs."""
    return f"{get_checkpoint_dir(spark)}/termcast/{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage, registered for cleanup by the innermost active `scratch_scope`."""
    path = new_unique_path(spark, prefix)
    _scope_folders.get([]).append(path)
    return path


def materialize(df: DataFrame, **options: int) -> DataFrame:
    """Materialize a large DataFrame as Parquet, so it is computed once and each consumer gets column pruning.

    `options` are passed to Spark's Parquet writer.
    """
    return _write_and_reload(df, new_scratch_path(df.sparkSession, "stage"), **options)


def _write_and_reload(df: DataFrame, path: str, **options: int) -> DataFrame:
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the tables materialized in this scope on exit. Consume or save job results before the scope ends."""
    scratch_paths: list[str] = []
    token = _scope_folders.set(scratch_paths)
    try:
        yield
    finally:
        _scope_folders.reset(token)
        for path in scratch_paths:
            file_system, location = files.locate(spark, path)
            file_system.delete(location, True)


def leaves_no_scratch(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to delete its scratch tables on exit. Its result must be read from its output directory."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        with scratch_scope(spark):
            return job(spark, *args, **kwargs)

    return wrapper


def keeps_only_result(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function to materialize its result and delete its other scratch tables.

    The function must take a DataFrame or SparkSession argument.
    """

    @wraps(build)
    def wrapper(*args, **kwargs) -> DataFrame:
        spark_arg = next(
            value
            for value in (*args, *kwargs.values())
            if isinstance(value, (DataFrame, SparkSession))
        )
        spark = (
            spark_arg if isinstance(spark_arg, SparkSession) else spark_arg.sparkSession
        )
        path = new_scratch_path(spark, "stage")
        with scratch_scope(spark):
            return _write_and_reload(build(*args, **kwargs), path)

    return wrapper


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame, preserving its partitioning and the row order within partitions."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
