"""Jobs that update stored tables. Refresh jobs treat their source rows as an incremental batch."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termcast.domain import FEATURES, LIVE_MODEL, NEXT_TERM, RESULT_COLS, STUDENT_ID_COL
from termcast.operators import incremental
from termcast.operators.fingerprint import fingerprint
from termcast.operators.follow_up import ForecastStore
from termcast.operators.panel import select_with_term_label
from termcast.plans.dataset import Dataset, Source
from termcast.sources.output import Output
from termcast.sources.scratch import keeps_only_result, leaves_no_scratch


def merge_postings(
    spark: SparkSession, source: Source, output: str, load_no: int
) -> DataFrame:
    """Upsert one load of postings into the stored `panel` and return the table. Loads may be late or replayed."""
    table = incremental.open_panel_table(
        spark, Output(spark, output, "merge_postings").path("panel")
    )
    incremental.upsert_load(table, Dataset(spark, source).records, load_no)
    return select_with_term_label(
        table.read(), "record_id", *RESULT_COLS, "first_load", "last_load"
    )


def refresh_features(spark: SparkSession, source: Source, output: str) -> DataFrame:
    """Apply late results and regrades to the stored `feature_table` and return the refreshed rows."""
    dataset = Dataset(spark, source)
    table = incremental.open_panel_table(
        spark, Output(spark, output, "refresh_features").path("feature_table")
    )
    refreshed_df = incremental.refresh_features(
        table, dataset.records, dataset.students
    )
    return select_with_term_label(refreshed_df, "change", *FEATURES, "pass_rate")


def refresh_admission(spark: SparkSession, source: Source, output: str) -> DataFrame:
    """Apply late or corrected `admission` records to the stored `feature_table` and return the refreshed rows."""
    table = incremental.open_panel_table(
        spark, Output(spark, output, "refresh_admission").path("feature_table")
    )
    refreshed_df = incremental.refresh_admission(table, Dataset(spark, source).students)
    return select_with_term_label(
        refreshed_df, "change", "admission_id", "tohop_xt", *FEATURES, "pass_rate"
    )


def reconcile_admission(spark: SparkSession, source: Source, output: str) -> DataFrame:
    """Reconcile the stored `feature_table` with the full `admission` table, including deletions."""
    table = incremental.open_panel_table(
        spark, Output(spark, output, "reconcile_admission").path("feature_table")
    )
    return select_with_term_label(
        incremental.reconcile_admission(table, Dataset(spark, source).students),
        *FEATURES,
        "pass_rate"
    )


@leaves_no_scratch
def store_forecasts(
    spark: SparkSession,
    source: Source,
    output: str,
    model: str = LIVE_MODEL,
    next_term: str = NEXT_TERM,
) -> DataFrame:
    """Store each request's forecast, risk band and underlying history for use by `refresh_forecasts`."""
    dataset = Dataset(spark, source)
    out = Output(spark, output, "store_forecasts")
    store = ForecastStore(spark, out.folder)
    store.start(
        dataset.requests,
        dataset.panel,
        dataset.students,
        dataset.model(model, out),
        next_term,
    )
    return store.forecasts.read().select(
        "request_id", STUDENT_ID_COL, "pred_pass_rate", "pred_tc_hoanthanh", "band"
    )


@keeps_only_result
def refresh_forecasts(
    spark: SparkSession, source: Source, output: str, model: str = LIVE_MODEL
) -> DataFrame:
    """Recompute stored forecasts affected by late results and regrades, and return them with their `movement`.

    Risk band changes are written to `band_changes.csv`. Replaying already applied postings is a no-op.
    """
    dataset = Dataset(spark, source)
    out = Output(spark, output, "refresh_forecasts")
    store = ForecastStore(spark, out.folder)
    changed_terms_df, refreshed_df = store.plan_refresh(
        dataset.records, dataset.students, dataset.model(model, out)
    )
    old_cols = ("old_pass_rate", "old_band")
    new_cols = ("pred_pass_rate", "pred_tc_hoanthanh", "band")
    report_df = refreshed_df.select(
        "request_id",
        STUDENT_ID_COL,
        "n_changed_terms",
        *old_cols,
        *new_cols,
        "movement"
    )
    if not changed_terms_df.isEmpty():
        out.csv("band_changes", report_df.filter("movement != 'same'"))
        store.apply(changed_terms_df, refreshed_df)
    return report_df


def input_fingerprints(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the shape and checksum of each input table to detect changes between runs."""
    fingerprint_dfs = [
        fingerprint(df).select(F.lit(name).alias("table_name"), "*")
        for name, df in Dataset(spark, source).deliveries.items()
    ]
    return reduce(DataFrame.unionByName, fingerprint_dfs)
