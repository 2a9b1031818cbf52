"""Jobs that fit, tune and publish the pass-rate model.

Each fit uses the number of trees set in its hyperparameters. Pass `max_trees` to cap it for a quick test run.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termcast.domain import (
    FEATURES,
    HOLDOUT_TERM,
    SEED,
    SNAPSHOT_TERM,
    STUDENT_ID_COL,
    TERM_COL,
)
from termcast.models import selection, tuning
from termcast.models.boosting import with_vector
from termcast.models.large_fits import store_examples
from termcast.models.settings import BASELINE
from termcast.operators.forecasts import with_predicted_credits
from termcast.operators.panel import collect_terms, select_with_term_label
from termcast.operators.requests import with_snapshot_features
from termcast.operators.splits import select_fold_terms
from termcast.plans.dataset import Dataset, Source
from termcast.plans.training_run import TrainingRun
from termcast.session import map_concurrently
from termcast.sources.output import Output
from termcast.sources.scratch import leaves_no_scratch


def holdout_evaluate(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    valid_term: str = HOLDOUT_TERM,
    max_trees: int | None = None,
) -> DataFrame:
    """Fit the baseline on all terms but one and predict that one; `baseline.json` has the RMSE after each tree."""
    run = TrainingRun(
        Dataset(spark, source),
        Output(spark, output, "holdout_evaluate"),
        valid_term,
        max_trees,
    )
    return select_with_term_label(
        run.judge_baseline(), "pass_rate", "raw_rate", "trees", "rmse"
    )


@leaves_no_scratch
def tune_hyperparameters(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    valid_term: str = HOLDOUT_TERM,
    trials: int = tuning.TRIALS,
    max_trees: int | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Search for the hyperparameters with the lowest holdout error and write them to `best_params.json`.

    Rerunning with the same output folder resumes the search, reusing completed trials.
    """
    run = TrainingRun(
        Dataset(spark, source),
        Output(spark, output, "tune_hyperparameters"),
        valid_term,
        max_trees,
    )
    return tuning.trials_table(spark, run.tune(trials, seed))


@leaves_no_scratch
def train_final_model(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings_file: str | None = None,
    max_trees: int | None = None,
) -> DataFrame:
    """Fit the model on all history with the saved hyperparameters, and publish it as `model` and `model_nodes.parquet`."""
    run = TrainingRun(
        Dataset(spark, source),
        Output(spark, output, "train_final_model"),
        max_trees=max_trees,
    )
    return run.publish(run.fit_final(settings_file)).drop("model_name")


@leaves_no_scratch
def rolling_origin_validation(
    spark: SparkSession, source: Source, folds: int = 5, max_trees: int | None = None
) -> DataFrame:
    """Run walk-forward validation of the baseline to check whether its accuracy is stable across terms."""
    examples_df = with_vector(
        store_examples(
            Dataset(spark, source).whole_features.select(
                TERM_COL, *FEATURES, "pass_rate"
            )
        )
    )
    fold_terms = select_fold_terms(collect_terms(examples_df), folds)
    return selection.walk_forward_validate(
        examples_df, fold_terms, BASELINE.capped(max_trees), "pass_rate"
    )


@leaves_no_scratch
def train_and_submit(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    valid_term: str = HOLDOUT_TERM,
    snapshot_term: str = SNAPSHOT_TERM,
    trials: int = tuning.TRIALS,
    max_trees: int | None = None,
) -> DataFrame:
    """The whole training run: judge the baseline, tune, refit on everything and write `submission.csv`.

    The refit reads `best_params.json` in the output folder, so a later run can skip tuning with `trials=0`.
    """
    dataset = Dataset(spark, source)
    out = Output(spark, output, "train_and_submit")
    out.report("table_sizes", dataset.delivery_sizes())
    run = TrainingRun(dataset, out, valid_term, max_trees)
    steps = [run.report_splits, run.judge_baseline]
    if trials > 0:
        steps.append(lambda: run.tune(trials))
    map_concurrently(spark, lambda step: step(), steps)

    model = run.fit_final()
    run.publish(model)
    requests_df = with_snapshot_features(
        dataset.requests, run.matrix, dataset.term(snapshot_term)
    )
    scored_df = model.transform(with_vector(requests_df)).withColumn(
        "raw_rate", F.col("prediction")
    )
    return out.submission(
        with_predicted_credits(scored_df).select(
            "request_id", STUDENT_ID_COL, "pred_pass_rate", "pred_tc_hoanthanh"
        )
    )
