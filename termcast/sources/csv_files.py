"""Lossless reading and writing of UTF-8 CSV files with headers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termcast.functions.numbers import finite_or_null, quoted
from termcast.sources.schemas import Table

# Use RFC 4180 quoting instead of Spark's backslash escapes, and preserve whitespace.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# A multiline CSV file is read by a single task, so file size must stay bounded as the table grows.
MAX_ROWS_PER_FILE = 250_000

# Lowercased null markers that spreadsheets and DataFrame libraries write for missing numbers.
_NUMERIC_NULL_VALUES = ("", "na", "n/a", "#n/a", "<na>", "nat", "null", "none")


def write_csv(
    df: DataFrame,
    folder: str,
    mode: str = "errorifexists",
    max_rows: int = MAX_ROWS_PER_FILE,
) -> None:
    """Write each partition as CSV files with uppercase headers and at most `max_rows` rows each (0 for no limit)."""
    renamed_df = df.toDF(*(name.upper() for name in df.columns))
    writer = renamed_df.write.options(
        **_CSV_OPTIONS, timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS"
    )
    writer.option("maxRecordsPerFile", max_rows).csv(folder, mode=mode)


def read_csv_text(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Read a file, or a folder of files with the same header, as string columns named by the header.

    Multiline CSV files are not splittable, so supply large tables as multiple files or pass
    `multiline=False`. A malformed record or a mismatched header fails the read.
    """
    return spark.read.options(**_CSV_OPTIONS).csv(
        path, multiLine=multiline, enforceSchema=False, mode="FAILFAST"
    )


def read_csv(
    spark: SparkSession, path: str, table: Table, multiline: bool = True
) -> DataFrame:
    """Read the table's columns and cast them to their schema types, matching headers regardless of order or case.

    Empty strings, NaN and infinities load as null. Any other value that can't be cast fails
    the read with an error naming the file and column.
    """
    raw_df = read_csv_text(spark, path, multiline)
    column_mapping = {
        header: header.lower()
        for header in raw_df.columns
        if header.lower() in table.types
    }
    return raw_df.select(
        [
            _cast_or_raise(header, table.types[col_name]).alias(col_name)
            for header, col_name in column_mapping.items()
        ]
    )


def _cast_or_raise(col_name: str, data_type: str) -> Column:
    raw_value = F.col(quoted(col_name))
    if data_type == "string":
        return F.nullif(raw_value, F.lit(""))
    double_value = raw_value.try_cast("double")
    if data_type == "double":
        cast_value = finite_or_null(double_value)
    elif data_type in ("int", "bigint"):
        # DataFrame libraries export integer columns containing nulls as floats, e.g. "18.0".
        cast_value = F.coalesce(
            raw_value.try_cast(data_type),
            F.regexp_replace(raw_value, r"\.0*\s*\z", "").try_cast(data_type),
        )
    else:
        cast_value = raw_value.try_cast(data_type)
    is_non_finite = double_value.isNotNull() & finite_or_null(double_value).isNull()
    is_missing = (
        raw_value.isNull()
        | is_non_finite
        | F.lower(F.trim(raw_value)).isin(*_NUMERIC_NULL_VALUES)
    )
    error_message = F.concat(
        F.col("_metadata.file_path"),
        F.lit(f": {col_name} must be {data_type} but is "),
        raw_value,
    )
    return F.coalesce(cast_value, F.when(~is_missing, F.raise_error(error_message)))
