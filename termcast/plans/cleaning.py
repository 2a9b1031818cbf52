"""Jobs that clean the raw input tables and report rejected records."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termcast.domain import ADMISSION_COLS, PANEL_KEY, RESULT_COLS, STUDENT_ID_COL
from termcast.functions.terms import start_year, term_label, term_no
from termcast.operators.ordering import with_row_number
from termcast.operators.panel import (
    summarize_admission,
    select_with_term_label,
    get_rejected_records,
    with_admission,
)
from termcast.plans.dataset import Dataset, Source
from termcast.sources.output import Output


def load_inputs(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Load the three raw input tables, report their sizes and union them into one typed DataFrame."""
    dataset = Dataset(spark, source)
    Output(spark, output, "load_inputs").report("table_sizes", dataset.delivery_sizes())
    tagged_dfs = [
        df.withColumnRenamed(df.columns[0], "row_id").withColumn(
            "source_table", F.lit(name)
        )
        for name, df in dataset.deliveries.items()
    ]
    union_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )
    return union_df.select(
        "source_table",
        "row_id",
        STUDENT_ID_COL,
        "hoc_ky",
        *RESULT_COLS,
        *ADMISSION_COLS,
    )


def current_records(spark: SparkSession, source: Source) -> DataFrame:
    """Return the panel: the latest record per student and term, with normalized term labels."""
    term_cols = [start_year().alias("start_year"), term_no().alias("term_no")]
    return select_with_term_label(
        Dataset(spark, source).panel, *term_cols, "record_id", *RESULT_COLS
    )


def current_admission(spark: SparkSession, source: Source) -> DataFrame:
    """Return each student's latest admission record, with the record count and a conflict flag."""
    return summarize_admission(Dataset(spark, source).admission)


def rejected_records(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    max_faulty: int | None = None,
) -> DataFrame:
    """Write every record excluded from the panel to the `quarantine` table, with its rejection reason.

    If `max_faulty` is set, fail after writing when more than that many records lack a student ID or a valid term.
    """
    out = Output(spark, output, "rejected_records")
    quarantine_df = out.table(
        "quarantine", get_rejected_records(Dataset(spark, source).records)
    )
    if (
        max_faulty is not None
        and (invalid_count := quarantine_df.filter("reason != 'superseded'").count())
        > max_faulty
    ):
        raise ValueError(
            f"{invalid_count} postings lack a student or a valid term, see {out.path('quarantine')}"
        )
    return quarantine_df.select(
        "record_id", STUDENT_ID_COL, "hoc_ky", "reason", "kept_record_id", "deliveries"
    )


def enrich_admission(spark: SparkSession, source: Source) -> DataFrame:
    """Enrich every raw record with its student's admission columns, without dropping or duplicating rows."""
    dataset = Dataset(spark, source)
    records_df = dataset.records.select("record_id", STUDENT_ID_COL, "hoc_ky")
    return with_admission(records_df, dataset.students).select(
        *records_df.columns, "admitted", *ADMISSION_COLS
    )


def chronological_export(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Number the panel rows by student and term and write them to `panel.csv`; part file names follow row order."""
    numbered_df = with_row_number(
        Dataset(spark, source).panel.select(*PANEL_KEY, *RESULT_COLS),
        PANEL_KEY,
        "row_no",
    )
    export_df = numbered_df.select(
        "row_no", STUDENT_ID_COL, term_label().alias("hoc_ky"), *RESULT_COLS
    )
    Output(spark, output, "chronological_export").csv("panel", export_df)
    return export_df
