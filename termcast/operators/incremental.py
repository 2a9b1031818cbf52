"""Incremental table updates that handle late, duplicate and out-of-order postings.

Only `posted_at` and `record_id` determine whether a posting changes a row, so loads are idempotent
and safe to replay, whether after an interruption or by accident.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termcast.domain import (
    ADMISSION_COLS,
    FEATURES,
    PANEL_KEY,
    STUDENT_ID_COL,
    TERM_COL,
)
from termcast.functions.numbers import fill_null
from termcast.functions.terms import term_label
from termcast.operators import history
from termcast.operators.features import (
    build_features,
    context_features,
    history_features,
)
from termcast.operators.history import AFTER_TERM, BEFORE_TERM
from termcast.operators.panel import PANEL_COLUMNS, POSTING_ORDER, build_panel
from termcast.sources.keyed_table import KeyedTable
from termcast.sources.schemas import require_columns
from termcast.sources.scratch import materialize


def open_panel_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open a table keyed by student and term, such as the panel or the feature table."""
    return KeyedTable(spark, path, PANEL_KEY)


def upsert_load(table: KeyedTable, records: DataFrame, load_no: int) -> None:
    """Upsert a load of postings into a stored panel, writing only the changed rows.

    `first_load` is the load that inserted a row, and `last_load` is the load that supplied its current posting.
    """
    combined = table.alongside(
        build_panel(records).withColumn("first_load", F.lit(load_no)), matching=records
    )
    key_window = Window.partitionBy(*PANEL_KEY).orderBy("_stored")
    version = F.struct(*POSTING_ORDER)
    stored_version, first_load = (
        F.lead(column).over(key_window) for column in (version, "first_load")
    )
    compared = combined.withColumns(
        {"_held": stored_version, "first_load": fill_null(first_load, load_no)}
    )
    changes = compared.filter(
        ~F.col("_stored") & (F.col("_held").isNull() | (version > F.col("_held")))
    )
    table.upsert(
        changes.select(*PANEL_COLUMNS, "first_load", F.lit(load_no).alias("last_load"))
    )


def rebuild_affected_histories(table: KeyedTable, records: DataFrame) -> DataFrame:
    """Return all panel rows for the students in a load, with the load's postings applied.

    `change` is "inserted" or "replaced" where an incoming posting takes effect, "downstream" in the student's
    later rows, and null elsewhere. Only these students' buckets are read from the stored panel.
    """
    combined = table.alongside(build_panel(records), matching=records)

    # Each student and term has one or two rows here. Keep the latest, preferring the stored row on a tie.
    window = Window.partitionBy(STUDENT_ID_COL).orderBy(
        TERM_COL, *POSTING_ORDER, "_stored"
    )
    is_superseded, has_older = (
        shift(TERM_COL).over(window).eqNullSafe(F.col(TERM_COL))
        for shift in (F.lead, F.lag)
    )
    change_type = F.when(
        ~F.col("_stored"), F.when(has_older, "replaced").otherwise("inserted")
    )
    deduplicated = combined.withColumns(
        {"_loses": is_superseded, "change": change_type}
    ).filter("NOT _loses")
    downstream = F.when(F.count("change").over(BEFORE_TERM.rows()) > 0, "downstream")
    return deduplicated.select(
        *PANEL_COLUMNS, F.coalesce("change", downstream).alias("change")
    )


def next_term_history(panel: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each student's `n_terms`, `last_term`, next-term history features and `extra_cols` from the latest row."""
    features = history_features(AFTER_TERM)
    latest = history.get_latest_rows(
        panel.withColumns({**features, **history.term_count(AFTER_TERM)})
    )
    n_terms = F.col("n_previous").alias("n_terms")
    last_term = term_label().alias("last_term")
    return latest.select(STUDENT_ID_COL, n_terms, last_term, *features, *extra_cols)


def store_features(table: KeyedTable, features: DataFrame) -> None:
    """Overwrite the stored feature table with the output of `build_features`.

    Each file is sorted by term, so jobs that filter on one term can skip the other terms' pages.
    """
    require_columns(
        features, (*PANEL_COLUMNS, *FEATURES, "pass_rate"), "the feature table"
    )
    table.replace(features)


def refresh_features(
    table: KeyedTable, records: DataFrame, students: DataFrame
) -> DataFrame:
    """Apply new postings to a stored feature table and return the upserted rows with their `change`.

    Only students with new postings are recomputed, and only their rows from the first changed term onward are
    written. The result matches a full rebuild once `refresh_admission` has applied any admission changes.
    """
    stored = table.read()
    features = build_features(rebuild_affected_histories(table, records), students)
    updates = materialize(
        features.dropna(subset="change").select(*stored.columns, "change")
    )
    table.upsert(updates.drop("change"))
    return updates


def refresh_admission(table: KeyedTable, students: DataFrame) -> DataFrame:
    """Apply late admission entries, one per student, and return the updated feature rows with their `change`.

    An entry is applied if the student had none ("admitted") or one with a lower id ("replaced"). Only these students'
    buckets are read. History features don't depend on admission, so they aren't recomputed.
    """
    stored = table.read(matching=students)
    stored_id = F.col("_held")
    rows = (
        stored.withColumnRenamed("admission_id", "_held")
        .drop(*ADMISSION_COLS)
        .join(students, STUDENT_ID_COL)
    )
    change_type = F.when(stored_id.isNull(), "admitted").when(
        stored_id < F.col("admission_id"), "replaced"
    )
    rows = rows.withColumns({**context_features(), "change": change_type}).dropna(
        subset="change"
    )
    updates = materialize(rows.select(*stored.columns, "change"))
    table.upsert(updates.drop("change"))
    return updates


def reconcile_admission(table: KeyedTable, students: DataFrame) -> DataFrame:
    """Update and return feature rows whose admission entry differs from `students`, which must be a full snapshot."""
    stored = table.read()
    entry_cols = ("admission_id", *ADMISSION_COLS)
    existing = stored.select(
        STUDENT_ID_COL, F.struct(*entry_cols).alias("_held")
    ).distinct()
    changed = (
        existing.join(students, STUDENT_ID_COL, "left")
        .filter(F.struct(*entry_cols) != F.col("_held"))
        .drop("_held")
    )
    rows = (
        stored.drop(*entry_cols)
        .join(changed, STUDENT_ID_COL)
        .withColumns(context_features())
    )
    updates = materialize(rows.select(stored.columns))
    table.upsert(updates)
    return updates
