"""Check that every exact job matches its reference SQL on data that includes edge cases."""

import pytest

from termcast.cli import discover_jobs
from termcast.operators import skew
from termcast.plans.plain_sql import find_sql_files, build_sql_query
from tests.compare import assert_same_rows, run_sql


@pytest.mark.usefixtures("like_large_data")
@pytest.mark.parametrize(
    "name",
    [
        "rejected_records",
        "one_hot_fitted",
        "frequency_target_encode",
        "routed_forecast",
    ],
)
def test_skew_joins_match_reference_sql(spark, odd_data, monkeypatch, name):
    limits = {
        "MAX_BROADCAST_BYTES": 0,
        "MAX_BROADCAST_KEYS": 0,
        "MIN_ROWS_PER_TASK": 10,
        "HOT_KEY_ROWS": 1,
    }
    for setting, value in {**limits, "SALTS_PER_TASK": 40}.items():
        monkeypatch.setattr(skew, setting, value)
    assert_same_rows(
        discover_jobs()[name](spark, odd_data).toArrow(),
        run_sql(build_sql_query(name), odd_data),
    )
