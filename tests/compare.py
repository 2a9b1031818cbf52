"""Helpers for comparing Spark results with expected rows and with reference SQL run by DuckDB on the same files."""

import csv
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from termcast.plans.plain_sql import build_sql_query
from termcast.sources.schemas import ADMISSION, MODEL_NODES, RECORDS, REQUESTS, UPLOADS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in (RECORDS, ADMISSION, REQUESTS, UPLOADS, MODEL_NODES):
            path = Path(data_dir, f"{table.name}.parquet")
            if path.exists():
                connection.execute(
                    f"CREATE VIEW {table.name} AS SELECT * FROM read_parquet('{path}')"
                )
        return pa.table(connection.sql(sql))


def query_to_pandas(query_name: str, data_dir: str) -> pd.DataFrame:
    return run_sql(build_sql_query(query_name), data_dir).to_pandas()


def read_csv_export(export_dir: Path) -> list[dict]:
    """Read a directory of CSV files with headers, in file name order, using Python's `csv` module."""
    rows = []
    for path in sorted(export_dir.glob("*.csv")):
        with path.open(encoding="utf-8", newline="") as file:
            rows += csv.DictReader(file)
    return rows


def rmse(actual, predicted) -> float:
    return float(np.sqrt(np.mean((actual - predicted) ** 2)))


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert equal schemas and rows, ignoring row order. Distinct rows must differ in a non-float, non-list column."""
    assert [(field.name, _normalize_type(field.type)) for field in actual.schema] == [
        (field.name, _normalize_type(field.type)) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if not (pa.types.is_floating(field.type) or pa.types.is_list(field.type))
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        if pa.types.is_floating(actual_col.type):
            is_close = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-12,
                atol=tolerance,
                equal_nan=True,
            )
            matches = is_close & (
                actual_col.is_null().to_numpy() == expected_col.is_null().to_numpy()
            )
        else:
            matches = np.array(
                [
                    a == b
                    for a, b in zip(actual_col.to_pylist(), expected_col.to_pylist())
                ],
                dtype=bool,
            )
        first_mismatch = np.flatnonzero(~matches)[:1]
        assert matches.all(), (
            f"{name} differs in {(~matches).sum()} rows, first: {actual.take(first_mismatch).to_pylist()}"
            f" instead of {expected.take(first_mismatch).to_pylist()}"
        )


def _normalize_type(dtype: pa.DataType) -> str:
    return f"list of {dtype.value_type}" if pa.types.is_list(dtype) else str(dtype)


def collect_rows(df, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples (nulls first), optionally selecting only the given columns."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def approx_rows(rows: list[tuple], tolerance: float = 1e-6) -> list:
    return [pytest.approx(row, abs=tolerance) for row in rows]
