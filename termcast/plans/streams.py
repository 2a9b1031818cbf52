"""Jobs that read one input table as a stream. Its path must be a folder that receives Parquet files.

Each job processes the files not seen by earlier runs with the same `output` and returns the cumulative
result. With a trigger interval such as `every="1 minute"`, it keeps running instead.
"""

from pyspark.sql import DataFrame, SparkSession

from termcast.domain import LIVE_MODEL, NEXT_TERM, RESULT_COLS, SNAPSHOT_TERM
from termcast.operators.panel import select_with_term_label
from termcast.plans.dataset import Dataset, Source
from termcast.sources.output import Output
from termcast.sources.schemas import RECORDS, REQUESTS, UPLOADS
from termcast.streaming import postings, requests, uploads


def stream_current_records(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert a stream of postings into the panel, handling regrades, duplicates and late arrivals."""
    folder = Output(spark, output, "stream_current_records").folder
    postings.start_panel_upsert(
        Dataset(spark, source).stream(RECORDS), folder, every
    ).awaitTermination()
    return select_with_term_label(
        postings.panel_table(spark, folder).read(), "record_id", *RESULT_COLS
    )


def stream_student_history(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update each student's history features for their next term as results arrive."""
    folder = Output(spark, output, "stream_student_history").folder
    postings.start_history_updates(
        Dataset(spark, source).stream(RECORDS), folder, every
    ).awaitTermination()
    return postings.history_table(spark, folder).read()


def stream_posting_quality(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Monitor the weekly volume and data quality of deduplicated incoming postings."""
    folder = Output(spark, output, "stream_posting_quality").folder
    postings.start_quality_monitor(
        Dataset(spark, source).stream(RECORDS), folder, every
    ).awaitTermination()
    return postings.quality_table(spark, folder).read()


def stream_request_scoring(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    every: str | None = None,
    model: str = LIVE_MODEL,
    snapshot_term: str = SNAPSHOT_TERM,
) -> DataFrame:
    """Score requests as they arrive during registration, using a fixed feature snapshot and a saved model."""
    dataset = Dataset(spark, source)
    folder = Output(spark, output, "stream_request_scoring").folder
    requests.score_requests(
        dataset.stream(REQUESTS),
        dataset.features,
        dataset.term(snapshot_term),
        dataset.model(model),
        folder,
        every,
    ).awaitTermination()
    return requests.read_forecasts(spark, folder)


def stream_risk_watchlist(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    every: str | None = None,
    model: str = LIVE_MODEL,
    next_term: str = NEXT_TERM,
) -> DataFrame:
    """Maintain a watchlist of high-risk students as credit loads are revised during registration."""
    dataset = Dataset(spark, source)
    folder = Output(spark, output, "stream_risk_watchlist").folder
    requests.start_watchlist_updates(
        dataset.stream(REQUESTS),
        dataset.panel,
        dataset.students,
        dataset.model(model),
        folder,
        every,
        next_term,
    ).awaitTermination()
    return requests.watchlist_table(spark, folder).read()


def stream_upload_scoring(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    every: str | None = None,
    model: str = LIVE_MODEL,
    snapshot_term: str = SNAPSHOT_TERM,
) -> DataFrame:
    """Process uploads as they arrive: reject invalid files, score valid ones and write a receipt for each upload."""
    dataset = Dataset(spark, source)
    folder = Output(spark, output, "stream_upload_scoring").folder
    uploads.process_uploads(
        dataset.stream(UPLOADS),
        dataset.features,
        dataset.model(model),
        folder,
        every,
        snapshot_term,
    ).awaitTermination()
    return uploads.read_receipts(spark, folder)
