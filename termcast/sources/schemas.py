"""Schemas of the five input tables."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Table:
    """An input table's schema. The first column is the row ID; `optional` columns may be missing."""

    name: str
    types: Mapping[str, str]
    optional: tuple[str, ...] = ()

    @property
    def row_id(self) -> str:
        return next(iter(self.types))

    @property
    def required(self) -> list[str]:
        return [column for column in self.types if column not in self.optional]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{column} {dtype}" for column, dtype in self.types.items())


RECORDS = Table(
    "academic_records",
    {
        "record_id": "bigint",
        "ma_so_sv": "string",
        "hoc_ky": "string",
        "cpa": "double",
        "gpa": "double",
        "tc_dangky": "int",
        "tc_hoanthanh": "int",
        "posted_at": "timestamp_ntz",
    },
    optional=("record_id", "cpa", "posted_at"),
)

ADMISSION = Table(
    "admission",
    {
        "admission_id": "bigint",
        "ma_so_sv": "string",
        "nam_tuyensinh": "int",
        "ptxt": "string",
        "tohop_xt": "string",
        "diem_trungtuyen": "double",
        "diem_chuan": "double",
    },
    optional=("admission_id", "ptxt", "tohop_xt"),
)

REQUESTS = Table(
    "forecast_requests",
    {
        "request_id": "bigint",
        "ma_so_sv": "string",
        "hoc_ky": "string",
        "tc_dangky": "int",
        "requested_at": "timestamp_ntz",
    },
    optional=("request_id", "hoc_ky", "requested_at"),
)

UPLOADS = Table(
    "uploads",
    {
        "upload_id": "bigint",
        "received_at": "timestamp_ntz",
        "file_name": "string",
        "top_k": "int",
        "snapshot_term": "string",
        "csv_text": "string",
    },
    optional=("received_at", "file_name", "top_k", "snapshot_term"),
)

MODEL_NODES = Table(
    "model_nodes",
    {
        "node_id": "bigint",
        "model_name": "string",
        "tree_no": "int",
        "tree_weight": "double",
        "node_depth": "int",
        "feature": "string",
        "threshold": "double",
        "left_id": "bigint",
        "right_id": "bigint",
        "leaf_value": "double",
        "cover": "bigint",
        "gain": "double",
    },
)


def require_columns(df: DataFrame, columns: Iterable[str], source_name: str) -> None:
    """Fail fast with ValueError if any column is missing. Names are matched case-insensitively."""
    existing_columns = {name.lower() for name in df.columns}
    missing_columns = [name for name in columns if name.lower() not in existing_columns]
    if missing_columns:
        raise ValueError(f"Missing from {source_name}: {', '.join(missing_columns)}")
