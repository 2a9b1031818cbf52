"""Small test tables. All rows, including the malformed labels and files, are synthetic."""

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from termcast.sources.schemas import (
    ADMISSION,
    MODEL_NODES,
    RECORDS,
    REQUESTS,
    UPLOADS,
    Table,
)

NAN, INF = float("nan"), float("inf")
MAX_INT32 = 2**31 - 1
TABLES = {
    table.name: table for table in (RECORDS, ADMISSION, REQUESTS, UPLOADS, MODEL_NODES)
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def date_from_offset(days: int) -> datetime:
    """Return the datetime `days` days after Monday, 1 January 2024."""
    return datetime(2024, 1, 1) + timedelta(days=days)


def make_arrow_table(table: Table, rows) -> pa.Table:
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in table.types.items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_df(spark, table: Table, rows):
    return spark.createDataFrame(make_arrow_table(table, rows), table.ddl)


def write_tables(
    data_dir: Path, rows_by_table: dict, on_top_of: str | None = None
) -> str:
    data_dir.mkdir(exist_ok=True)
    for name, rows in rows_by_table.items():
        base_tables = (
            [pq.read_table(f"{on_top_of}/{name}.parquet")] if on_top_of else []
        )
        pq.write_table(
            pa.concat_tables([*base_tables, make_arrow_table(TABLES[name], rows)]),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def postings(*rows):
    """Build academic records from (student, term label, cpa, gpa, registered, completed), dated a day apart in order."""
    return [
        (record_id, *row, date_from_offset(record_id))
        for record_id, row in enumerate(rows, start=1)
    ]


def entries(*rows):
    """Build admission rows from (student, cohort, method, subject group, score, cut-off)."""
    return [(admission_id, *row) for admission_id, row in enumerate(rows, start=1)]


def requests(*rows):
    """Build forecast requests from (student, term label, credits)."""
    return [
        (request_id, *row, date_from_offset(request_id))
        for request_id, row in enumerate(rows, start=1)
    ]


def make_uploads(*csv_texts, top_k=None, snapshot_term=None, first_id=1):
    return [
        (upload_id, date_from_offset(0), "class.csv", top_k, snapshot_term, text)
        for upload_id, text in enumerate(csv_texts, first_id)
    ]


TWO_TREE_NODES = [
    (0, "live", 0, 1.0, 0, "HIST_PASS_RATE", 0.7, 1, 2, None, 100, 6.0),
    (1, "live", 0, 1.0, 1, "TC_DANGKY", 16.0, 3, 4, None, 40, 1.0),
    (2, "live", 0, 1.0, 1, None, None, None, None, 0.9, 60, None),
    (3, "live", 0, 1.0, 2, None, None, None, None, 0.6, 10, None),
    (4, "live", 0, 1.0, 2, None, None, None, None, 0.4, 30, None),
    (5, "live", 1, 0.5, 0, "LAG1_GPA", 2.0, 6, 7, None, 100, 3.0),
    (6, "live", 1, 0.5, 1, None, None, None, None, -0.2, 50, None),
    (7, "live", 1, 0.5, 1, None, None, None, None, 0.4, 50, None),
]

WORKED_EXAMPLE = {
    RECORDS.name: postings(
        ("SV1", "HK2 2023-2024", 2.5, 1.0, 25, 5),
        ("SV3", "HK2 2022-2023", 3.5, 3.5, 12, 15),
        ("SV1", "HK2 2020-2021", 2.5, 2.0, 20, 10),
        ("SV2", "HK2 2023-2024", 2.0, None, 0, 0),
        ("SV1", "HK1 2023-2024", 3.0, 4.0, 10, 10),
        ("SV2", "HK1 2023-2024", 2.0, 2.0, 16, 8),
        ("SV1", "HK1 2020-2021", 3.0, 3.0, 20, 20),
    ),
    ADMISSION.name: entries(
        ("SV1", 2020, "100", "A00", 24.5, 22.0),
        ("SV2", 2023, "999", "D01", None, 20.0),
        ("SV4", 2024, "402", "A01", 27.0, 25.0),
    ),
    REQUESTS.name: requests(
        ("SV1", "HK1 2024-2025", 18),
        ("SV2", "HK1 2024-2025", 15),
        ("SV3", "HK1 2024-2025", 14),
        ("SV4", "HK1 2024-2025", 20),
    ),
    UPLOADS.name: make_uploads(
        'NOTE,TC_DANGKY,MA_SO_SV\n"a ""b"",\nc",15,SV2\n,many,SV1\n',
        "MA_SO_SV\nSV1\n",
        top_k=3,
    ),
    MODEL_NODES.name: TWO_TREE_NODES,
}

_HEADER = "MA_SO_SV,TC_DANGKY\n"

EDGE_CASE_ROWS = {
    RECORDS.name: postings(
        ("long", "HK9 0998-0999", 1.0, 1.0, 10, 5),
        *(
            ("long", f"{year}-{year + 1}-{n}", 2.0, n / 3, 12 + n, 2 * n)
            for year in (2001, 2002)
            for n in range(1, 10)
        ),
        ("long", "HK2 2023-2024", 2.0, 2.0, 300, 20),
        ("zero", "HK1 2022-2023", -0.0, 0.0, 0, 7),
        ("zero", "HK2 2022-2023", -1.0, -INF, 5, -9),
        ("zero", "HK3 2022-2023", NAN, 9.5, -5, None),
        ("zero", "HK1 2023-2024", 3.0, None, 0, 0),
        ("zero", "HK2_2023-2024", None, 3.0, None, 4),
        ("huge", "HK1 2003-2004", 2.0, 2.0, MAX_INT32, -MAX_INT32),
        ("huge", "HK2 2003-2004", 2.0, 2.0, MAX_INT32, MAX_INT32),
        ("huge", "HK3 2003-2004", 2.0, 2.0, 1, 1),
        ("blank", "HK1 2005-2006", None, None, None, None),
        ("blank", "  HK2   2023-2024 ", None, None, None, None),
        ("～", "HK1 2023-2024", 2.0, 2.0, 10, 10),
        ("\U0001f600", "HK1 2023-2024", 2.0, 2.0, 10, 0),
        (" ", "HK1 2023-2024", 2.0, 2.0, 10, 9),
        ("", "HK1 2023-2024", 2.0, 2.0, 10, 9),
        (None, None, 2.0, 2.0, 10, 9),
        ("bad", "   ", 2.0, 2.0, 10, 9),
        ("bad", "HK1 2023-2024\n", 2.0, 2.0, 10, 9),
        ("bad", "\tHK1 2023-2024", 2.0, 2.0, 10, 9),
        ("bad", "HK0 2023-2024", 2.0, 2.0, 10, 9),
    )
    + 2 * [(900, "tied", "HK1 2023-2024", 1.0, 1.0, 10, 1, date_from_offset(5))]
    + [
        (901, "tied", "2023-2024-1", None, 3.0, 10, 3, date_from_offset(5)),
        (902, "tied", "HK1 2023-2024", 2.0, 2.0, 10, 2, date_from_offset(4)),
    ],
    ADMISSION.name: entries(
        ("long", 14, "", "\U0001f600", INF, None),
        ("zero", 2022, "100", "～", NAN, 20.0),
        ("zero", 2022, "100", "～", None, 20.0),
        ("blank", 2021, "1", "A00", 25.0, 20.0),
        ("blank", None, None, None, None, None),
        ("lonely", 1990, "unheard of", "K00", None, -0.0),
        ("newcomer", 2025, "new", "new", 30.0, 20.0),
        ("", 2020, "100", "A00", 20.0, 20.0),
        (None, 2020, "100", "A00", 20.0, 20.0),
    ),
    REQUESTS.name: requests(
        ("long", "HK9 0998-0999", 10),
        ("long", "2002-2003-4", 1_200_000),
        ("zero", "HK2 2022-2023", -3),
        ("zero", "HK1 2023-2024", 0),
        ("zero", "nonsense", None),
        ("huge", None, 20),
        ("blank", "HK1 2010-2011", 20),
        ("lonely", "", 20),
        ("newcomer", None, -20),
        (" ", None, 20),
        ("", None, 20),
        (None, None, None),
    ),
    UPLOADS.name: make_uploads(
        None,
        "\ufeff\r\n\n",
        _HEADER.strip(),
        _HEADER + '"open,1\n',
        _HEADER + '"closed"on,1\n',
        _HEADER + "a,1,\n",
        _HEADER
        + '""\n \n,\nback\\"slash,1e999\nzero,0x10\nzero,18d\nzero, -.5 \nlong,1234567.\n',
        'TC_DANGKY,,MA_SO_SV,TC_DANGKY,HOC_KY\r\n"1\r\n2","x\ry",zero,9,HK1_2020-2021\r\n\r\n1e-5,"""",long',
        " MA_SO_SV,TC_DANGKY\nzero,1",
        top_k=50,
        snapshot_term="HK2 2022-2023",
    )
    + make_uploads(
        _HEADER + "long,18.5", top_k=-1, snapshot_term="HK9 0998-0999", first_id=50
    ),
    MODEL_NODES.name: [],
}
