"""Input tables and the derived tables shared by most jobs."""

from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termcast.domain import FEATURES, PANEL_KEY, TERM_COL
from termcast.functions.terms import try_parse_term
from termcast.models.ensemble import TreeEnsemble
from termcast.models.scoring import load_ensemble
from termcast.operators.features import build_features
from termcast.operators.incremental import open_panel_table
from termcast.operators.panel import (
    PANEL_COLUMNS,
    build_panel,
    build_students,
    has_term_label,
    collect_terms,
    get_latest_term,
    build_panel_by_student,
    collect_raw_terms,
    filter_valid_records,
)
from termcast.operators.requests import with_fresh_features, with_snapshot_features
from termcast.operators.skew import ensure_parallelism
from termcast.session import map_concurrently
from termcast.sources.output import Output
from termcast.sources.schemas import (
    ADMISSION,
    MODEL_NODES,
    RECORDS,
    REQUESTS,
    UPLOADS,
    Table,
    require_columns,
)
from termcast.sources.tables import Inputs, read_table, read_upload_files, stream_table

# A directory containing the input tables, or an `Inputs` specifying their locations.
Source = str | Inputs


class Dataset:
    """A job's tables, each loaded on first access. Derived tables are lazy query plans and are not materialized."""

    def __init__(self, spark: SparkSession, source: Source):
        self.spark = spark
        self.inputs = source if isinstance(source, Inputs) else Inputs(str(source))

    @cached_property
    def records(self) -> DataFrame:
        return read_table(self.spark, self.inputs, RECORDS)

    @cached_property
    def admission(self) -> DataFrame:
        return read_table(self.spark, self.inputs, ADMISSION)

    @cached_property
    def requests(self) -> DataFrame:
        return read_table(self.spark, self.inputs, REQUESTS)

    @cached_property
    def uploads(self) -> DataFrame:
        if self.inputs.upload_files:
            return read_upload_files(self.spark, self.inputs.upload_files)
        return ensure_parallelism(
            read_table(self.spark, self.inputs, UPLOADS), UPLOADS.row_id
        )

    @cached_property
    def nodes(self) -> DataFrame:
        return read_table(self.spark, self.inputs, MODEL_NODES)

    def stream(self, table: Table) -> DataFrame:
        return stream_table(self.spark, self.inputs, table)

    @cached_property
    def deliveries(self) -> dict[str, DataFrame]:
        """The registrar's three raw input tables, keyed by name. All must exist before any is loaded."""
        tables = {"records": RECORDS, "admission": ADMISSION, "requests": REQUESTS}
        for table in tables.values():
            self.inputs.locate(self.spark, table)
        dfs = map_concurrently(self.spark, partial(getattr, self), tables)
        return {table.name: df for table, df in zip(tables.values(), dfs)}

    def delivery_sizes(self) -> dict[str, dict[str, int]]:
        return {
            name: {"rows": df.count(), "columns": len(df.columns)}
            for name, df in self.deliveries.items()
        }

    @cached_property
    def postings(self) -> DataFrame:
        return filter_valid_records(self.records)

    @cached_property
    def panel(self) -> DataFrame:
        return (
            self.features.select(*PANEL_COLUMNS)
            if self.inputs.feature_store
            else build_panel(self.records)
        )

    @cached_property
    def panel_keys(self) -> DataFrame:
        """The panel's distinct (student, term) keys, computed without resolving the latest record per key."""
        return (
            (self.features if self.inputs.feature_store else self.postings)
            .select(*PANEL_KEY)
            .distinct()
        )

    @cached_property
    def students(self) -> DataFrame:
        return build_students(self.admission)

    @cached_property
    def features(self) -> DataFrame:
        if not self.inputs.feature_store:
            return build_features(self.panel, self.students)
        stored_df = open_panel_table(self.spark, self.inputs.feature_store).read()
        require_columns(stored_df, FEATURES, self.inputs.feature_store)
        return stored_df

    @cached_property
    def whole_panel(self) -> DataFrame:
        """`panel` optimized for jobs that read every student's history. Saves a shuffle at the cost of a scan."""
        return (
            self.panel
            if self.inputs.feature_store
            else build_panel_by_student(self.records)
        )

    @cached_property
    def whole_features(self) -> DataFrame:
        """`features` built from `whole_panel`."""
        return (
            self.features
            if self.inputs.feature_store
            else build_features(self.whole_panel, self.students)
        )

    @cached_property
    def terms(self) -> list[int]:
        return (
            collect_terms(self.features)
            if self.inputs.feature_store
            else collect_raw_terms(self.records)
        )

    def term(self, preferred_term: str) -> int:
        """Return the key of `preferred_term` if present, otherwise of the latest term. Raises if there are no terms."""
        term_key = try_parse_term(preferred_term)
        if (
            term_key is not None
            and not self.inputs.feature_store
            and has_term_label(self.records, preferred_term)
        ):
            return term_key
        return term_key if term_key in self.terms else get_latest_term(self.terms)

    def features_in(self, preferred_term: str) -> DataFrame:
        return self.features.filter(F.col(TERM_COL) == self.term(preferred_term))

    def snapshot_requests(self, preferred_term: str) -> DataFrame:
        return with_snapshot_features(
            self.requests, self.features, self.term(preferred_term)
        )

    def fresh_requests(self, default_term: str) -> DataFrame:
        return with_fresh_features(
            self.requests, self.panel, self.students, default_term
        )

    def model_names(self) -> list[str]:
        return sorted(
            name for (name,) in self.nodes.select("model_name").distinct().collect()
        )

    def nodes_of(self, model_name: str) -> DataFrame:
        return self.nodes.filter(F.col("model_name") == model_name)

    def model(self, name: str, out: Output | None = None) -> TreeEnsemble:
        """Load a saved model, reporting its corrupt node count to `out` if provided."""
        try:
            ensemble = load_ensemble(self.nodes_of(name))
        except ValueError as error:
            raise ValueError(f"Model {name!r} can't be used: {error}") from error
        if out:
            out.report("model_health", {"model": name, "n_damaged": ensemble.n_damaged})
        return ensemble
