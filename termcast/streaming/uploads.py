"""Streaming job over request files uploaded by advisers. The history and model are fixed at query start."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from termcast.domain import FEATURES, PANEL_KEY, SNAPSHOT_TERM, TERM_COL
from termcast.models.ensemble import TreeEnsemble
from termcast.operators import uploads
from termcast.operators.forecasts import with_forecast
from termcast.operators.panel import collect_terms
from termcast.sources.scratch import materialize
from termcast.streaming.batches import (
    append_batch,
    cached,
    for_each_batch,
    read_appended,
)


def read_receipts(spark: SparkSession, folder: str) -> DataFrame:
    return read_appended(spark, f"{folder}/receipts")


def process_uploads(
    uploads_df: DataFrame,
    features: DataFrame,
    model: TreeEnsemble,
    folder: str,
    every: str | None = None,
    snapshot_term: str = SNAPSHOT_TERM,
) -> StreamingQuery:
    """Score accepted uploads into `forecasts`, append rejected ones to `quarantine`, and log all in `receipts`."""
    # Sort the stored features by term so each micro-batch can skip terms its uploads don't reference.
    features = materialize(
        features.select(*PANEL_KEY, *FEATURES).sortWithinPartitions(TERM_COL)
    )
    resolved_df = uploads.with_snapshot_term(
        uploads_df, collect_terms(features), snapshot_term
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(uploads.parse_uploads(batch_df)) as parsed_df:
            rejected_df = parsed_df.filter(~uploads.is_accepted()).select(
                "upload_id", F.col("status").alias("reason")
            )
            append_batch(
                batch_df.select(uploads_df.columns).join(rejected_df, "upload_id"),
                f"{folder}/quarantine",
                batch_id,
            )

            scored_df = with_forecast(
                uploads.with_upload_features(
                    uploads.upload_requests(parsed_df), features
                ),
                model,
            )
            columns = (
                *uploads.REQUEST_COLUMNS,
                "in_snapshot",
                "pred_pass_rate",
                "pred_tc_hoanthanh",
            )
            forecasts_df = append_batch(
                scored_df.select(*columns), f"{folder}/forecasts", batch_id
            )
            append_batch(
                uploads.receipts(parsed_df, forecasts_df),
                f"{folder}/receipts",
                batch_id,
            )

    return for_each_batch(resolved_df, process_batch, folder, every)
