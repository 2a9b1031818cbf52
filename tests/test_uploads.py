"""Tests for validating uploads and writing their responses. All malformed files are synthetic."""

from termcast.operators.quality import check_requests
from termcast.sources.scratch import create_small_df
from tests.compare import collect_rows


def test_check_requests_reports_missing_columns_and_invalid_values(spark):
    rows = [("a", "18"), (" b", "18 tc"), ("", None), (None, "400")]
    requests_df = create_small_df(spark, rows, "ma_so_sv string, tc_dangky string")
    assert collect_rows(check_requests(requests_df)) == [
        ("hoc_ky", False, 4, 4, 0),
        ("ma_so_sv", True, 4, 2, 1),
        ("tc_dangky", True, 4, 1, 2),
    ]
