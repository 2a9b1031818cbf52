"""Incremental refresh of stored forecasts after late-arriving results and regrades."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termcast.domain import NEXT_TERM, STUDENT_ID_COL, TERM_COL
from termcast.functions.terms import term_key, term_label
from termcast.models.ensemble import TreeEnsemble
from termcast.operators.forecasts import with_forecast
from termcast.operators.history import AFTER_TERM
from termcast.operators.incremental import rebuild_affected_histories, open_panel_table
from termcast.operators.panel import PANEL_COLUMNS
from termcast.operators.requests import with_fresh_features
from termcast.operators.risk import BANDS, risk_band
from termcast.operators.skew import skew_aware_join
from termcast.sources.keyed_table import KeyedTable
from termcast.sources.scratch import materialize

_REQUEST_COLS = ("request_id", STUDENT_ID_COL, "hoc_ky", "tc_dangky")
_FORECAST_COLS = ("pred_pass_rate", "pred_tc_hoanthanh", "band")
_STORED_COLS = (
    *_REQUEST_COLS,
    *_FORECAST_COLS,
    "old_pass_rate",
    "old_band",
    "history_version",
)


class ForecastStore:
    """Stores the `forecasts` for all requests and the `panel` they were computed from.

    A refresh is planned first and then applied, writing the panel last. Each forecast records its previous values
    and the panel version at the time, so retrying an interrupted refresh produces the same plan.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.panel = open_panel_table(spark, f"{folder}/forecast_history")
        self.forecasts = KeyedTable(
            spark, f"{folder}/current_forecasts", ["request_id"]
        )

    def start(
        self,
        requests: DataFrame,
        panel: DataFrame,
        students: DataFrame,
        model: TreeEnsemble,
        term: str = NEXT_TERM,
    ) -> None:
        """Store the panel and the initial forecasts for all requests. `hoc_ky` is set to each request's target term."""
        self.panel.replace(panel.select(*PANEL_COLUMNS))
        forecasts = with_forecast(
            with_fresh_features(requests, self.panel.read(), students, term), model
        )
        initial_cols = {
            "hoc_ky": term_label(),
            "band": risk_band(),
            "old_pass_rate": F.col("pred_pass_rate"),
            "old_band": risk_band(),
            "history_version": F.lit(0),
        }
        self.forecasts.replace(
            forecasts.withColumns(initial_cols).select(*_STORED_COLS)
        )

    def plan_refresh(
        self, records: DataFrame, students: DataFrame, model: TreeEnsemble
    ) -> tuple[DataFrame, DataFrame]:
        """Return the panel rows changed by new records, and recomputed forecasts for requests that depend on them."""
        is_changed = F.col("change").isin("inserted", "replaced")
        version = self.panel.version
        histories = materialize(rebuild_affected_histories(self.panel, records))
        first_changes_df = (
            histories.filter(is_changed)
            .groupBy(STUDENT_ID_COL)
            .agg(F.min(TERM_COL).alias("first_change"))
        )
        stale_df = skew_aware_join(
            self.forecasts.read(), first_changes_df, [STUDENT_ID_COL]
        ).filter(F.col("first_change") < term_key())

        is_retry = F.col("history_version") == version
        previous_cols = {
            old_col: F.when(is_retry, F.col(old_col)).otherwise(F.col(current_col))
            for old_col, current_col in {
                "old_pass_rate": "pred_pass_rate",
                "old_band": "band",
            }.items()
        }
        stale_df = materialize(
            stale_df.withColumns(previous_cols).select(*_REQUEST_COLS, *previous_cols)
        )
        count_cols = {
            "n_changed_terms": F.count_if(is_changed)
            .over(AFTER_TERM.rows())
            .cast("int")
        }
        refreshed_df = with_forecast(
            with_fresh_features(stale_df, histories, students, more_history=count_cols),
            model,
        )

        bands_by_risk = F.lit(list(BANDS))
        band_delta = F.array_position(bands_by_risk, risk_band()) - F.array_position(
            bands_by_risk, F.col("old_band")
        )
        movement = (
            F.when(band_delta < 0, "worse")
            .when(band_delta > 0, "better")
            .otherwise("same")
        )
        refreshed_df = refreshed_df.withColumns(
            {
                "band": risk_band(),
                "movement": movement,
                "history_version": F.lit(version),
            }
        )
        return histories.filter(is_changed), materialize(
            refreshed_df.select(*_STORED_COLS, *count_cols, "movement")
        )

    def apply(self, changed_terms_df: DataFrame, refreshed_df: DataFrame) -> None:
        self.forecasts.upsert(refreshed_df.select(*_STORED_COLS))
        self.panel.upsert(changed_terms_df.select(*PANEL_COLUMNS))
