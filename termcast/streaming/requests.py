"""Streaming jobs over forecast requests during registration. The history and model are fixed at query start."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from termcast.domain import NEXT_TERM, PANEL_KEY, RESULT_COLS, STUDENT_ID_COL
from termcast.models.ensemble import TreeEnsemble
from termcast.operators.forecasts import with_forecast
from termcast.operators.panel import has_student_id
from termcast.operators.requests import (
    filter_snapshot_features,
    with_fresh_features,
    with_snapshot_features,
)
from termcast.operators.risk import is_high_risk
from termcast.sources.keyed_table import KeyedTable
from termcast.sources.scratch import materialize
from termcast.streaming.batches import append_batch, for_each_batch, read_appended


def read_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    return read_appended(spark, f"{folder}/forecasts")


def watchlist_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(spark, f"{folder}/watchlist", [STUDENT_ID_COL])


def score_requests(
    requests: DataFrame,
    features: DataFrame,
    snapshot_term: int,
    model: TreeEnsemble,
    folder: str,
    every: str | None = None,
) -> StreamingQuery:
    """Score each request with the snapshot term's features and append it to the table read by `read_forecasts`."""
    snapshot_df = materialize(filter_snapshot_features(features, [snapshot_term]))

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        forecasts_df = with_forecast(
            with_snapshot_features(batch_df, snapshot_df, snapshot_term), model
        )
        columns = (
            "request_id",
            STUDENT_ID_COL,
            "requested_at",
            "in_snapshot",
            "pred_pass_rate",
            "pred_tc_hoanthanh",
        )
        append_batch(forecasts_df.select(*columns), f"{folder}/forecasts", batch_id)

    return for_each_batch(requests, score_batch, folder, every)


def start_watchlist_updates(
    requests: DataFrame,
    panel_df: DataFrame,
    students_df: DataFrame,
    model: TreeEnsemble,
    folder: str,
    every: str | None = None,
    next_term: str = NEXT_TERM,
) -> StreamingQuery:
    """Maintain `watchlist_table` with the students whose latest request is high risk.

    The latest request per student is a streaming aggregate, so a late-arriving older request can't replace
    it, and each micro-batch scores only the students it contains. Their latest requests are logged
    in `revisions`.
    """
    panel_df, students_df = materialize(
        panel_df.select(*PANEL_KEY, *RESULT_COLS)
    ), materialize(students_df)
    latest = F.max(F.struct("requested_at", "request_id", "hoc_ky", "tc_dangky"))
    latest_df = (
        requests.filter(has_student_id())
        .groupBy(STUDENT_ID_COL)
        .agg(latest.alias("request"))
        .select(STUDENT_ID_COL, "request.*")
    )

    def upsert_watchlist(batch_df: DataFrame, batch_id: int) -> None:
        revisions_df = append_batch(batch_df, f"{folder}/revisions", batch_id)
        forecasts_df = with_forecast(
            with_fresh_features(revisions_df, panel_df, students_df, next_term), model
        )
        updates_df = forecasts_df.select(
            STUDENT_ID_COL, "request_id", "tc_dangky", "pred_pass_rate"
        )
        watchlist_table(batch_df.sparkSession, folder).upsert(
            updates_df, remove=~is_high_risk()
        )

    return for_each_batch(latest_df, upsert_watchlist, folder, every)
