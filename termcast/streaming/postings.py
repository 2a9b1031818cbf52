"""Streaming jobs over posted term results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from termcast.domain import PANEL_KEY, STUDENT_ID_COL
from termcast.functions.numbers import finite_or_null
from termcast.operators.incremental import (
    next_term_history,
    rebuild_affected_histories,
    open_panel_table,
)
from termcast.operators.panel import (
    POSTING_ORDER,
    build_panel,
    get_invalid_records,
    rejection_reason,
    with_term,
)
from termcast.sources.keyed_table import KeyedTable
from termcast.streaming.batches import (
    append_batch,
    cached,
    for_each_batch,
    deduplicate_within_arrow_batches,
)


def panel_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(spark, f"{folder}/panel", PANEL_KEY, POSTING_ORDER)


def history_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(spark, f"{folder}/student_history", [STUDENT_ID_COL])


def quality_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(spark, f"{folder}/weekly_quality", ["week_start"])


def start_panel_upsert(
    records_df: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Upsert postings into `panel_table` and append those without a student ID or valid term to `quarantine`.

    The table resolves each key to its latest posting, so a micro-batch is stateless and doesn't read the
    table. Older rows are compacted only once their bucket has received at least as many newer rows.
    """

    def upsert_panel(batch_df: DataFrame, batch_id: int) -> None:
        append_batch(get_invalid_records(batch_df), f"{folder}/quarantine", batch_id)
        panel_table(batch_df.sparkSession, folder).upsert(build_panel(batch_df))

    return for_each_batch(records_df, upsert_panel, folder, every)


def start_history_updates(
    records_df: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain each student's next-term features in `history_table`, upserting only changed students.

    A regrade can replace any earlier term, so running sums aren't enough: affected students are
    recomputed from their rows in a stored panel.
    """

    def upsert_histories(batch_df: DataFrame, _: int) -> None:
        spark = batch_df.sparkSession
        panel = open_panel_table(spark, f"{folder}/panel")
        with cached(rebuild_affected_histories(panel, batch_df)) as rebuilt_df:
            # Write the panel last: until it is committed, a replayed batch detects the same changes.
            histories_df = next_term_history(rebuilt_df, "change")
            history_table(spark, folder).upsert(
                histories_df.dropna(subset="change").drop("change")
            )
            panel.upsert(rebuilt_df.filter("change != 'downstream'").drop("change"))

    return for_each_batch(records_df, upsert_histories, folder, every)


def start_quality_monitor(
    records_df: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain weekly posting counts and data quality metrics in `quality_table`, upserting only changed weeks.

    The state store keeps every record ID on disk, so duplicates are dropped no matter how late they arrive.
    """
    checks = {
        "n_rejected": rejection_reason().isNotNull(),
        "n_missing_gpa": finite_or_null("gpa").isNull(),
        "n_over_completed": F.col("tc_hoanthanh") > F.col("tc_dangky"),
    }
    week = F.trunc(F.to_date("posted_at"), "week").alias("week_start")
    flagged_df = with_term(records_df).select(
        "record_id", week, *(check.alias(name) for name, check in checks.items())
    )
    weekly_df = (
        deduplicate_within_arrow_batches(flagged_df)
        .dropDuplicates(["record_id"])
        .groupBy("week_start")
        .agg(
            F.count("*").alias("n_postings"),
            *(F.count_if(name).alias(name) for name in checks),
        )
    )

    def upsert_metrics(batch_df: DataFrame, _: int) -> None:
        quality_table(batch_df.sparkSession, folder).upsert(batch_df)

    return for_each_batch(weekly_df, upsert_metrics, folder, every)
