"""Out-of-time model evaluation: always train on earlier rows and test on later ones.

Input rows should come from ``training_rows(metrics, lookahead=False)``.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import partial
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType

from fundgauge.functions.ratings import CLASSES, brier_score
from fundgauge.functions.sql import literal
from fundgauge.model.forest import DEFAULT_FOREST, Examples, ForestSettings, RatingModel
from fundgauge.model.saved import SavedModel
from fundgauge.schemas import DATE, DOUBLE, INT, LONG, struct
from fundgauge.session import cached, run_in_parallel
from fundgauge.sources.inputs import create_local_df

TUNING_DEPTHS = (5, 10)
TUNING_LEAF_ROWS = (10, 100)


class EvaluationMetrics(NamedTuple):
    """Test-set metrics for a model and for a baseline that uses only the training class priors."""

    train_rows: int
    test_rows: int
    baseline_accuracy: float
    baseline_brier: float
    accuracy: float
    brier: float


METRIC_TYPES = {
    name: LONG if name.endswith("_rows") else DOUBLE
    for name in EvaluationMetrics._fields
}


def split_by_date(df: DataFrame, test_start: date) -> tuple[DataFrame, DataFrame]:
    """Split into training rows labelled before ``test_start`` and test rows dated on or after it.

    Rows whose five-bar label window spans ``test_start`` are excluded from both sets, so no
    test-period price leaks into a training label.
    """
    return df.filter(f"exit_date < {literal(test_start)}"), df.filter(
        f"date >= {literal(test_start)}"
    )


def evaluate(model: RatingModel, scored: DataFrame) -> EvaluationMetrics | None:
    """Return accuracy and Brier score for labelled rows scored by ``model``, or None if empty."""
    class_priors = ", ".join(
        literal(count / model.training_rows) for count in model.class_rows
    )
    majority_class = max(CLASSES, key=lambda label: model.class_rows[label])
    result = scored.selectExpr(
        "count(*) AS test_rows",
        f"avg(int(label = {majority_class})) AS baseline_accuracy",
        f"avg({brier_score(f'array({class_priors})', 'label')}) AS baseline_brier",
        "avg(int(label = predicted_label)) AS accuracy",
        f"avg({brier_score('probabilities', 'label')}) AS brier",
    ).first()
    return (
        EvaluationMetrics(model.training_rows, **result.asDict())
        if result.test_rows
        else None
    )


def walk_forward(
    df: DataFrame,
    fold_starts: Sequence[date],
    settings: ForestSettings = DEFAULT_FOREST,
    test_months: int = 3,
) -> DataFrame:
    """Run walk-forward validation, refitting at each fold start and testing on ``test_months``.

    Folds with an empty training or test set are skipped.
    """

    def run_fold(start: date, examples: Examples, test_df: DataFrame) -> tuple:
        model = examples.fit(settings)
        return start, *evaluate(model, model.score(test_df))

    spark, jobs = df.sparkSession, []
    with cached(df):
        # Prepare folds sequentially, since each holds a copy of its training rows while doing so.
        for start in fold_starts:
            train_df, future_df = split_by_date(df, start)
            test_df = future_df.filter(
                f"date < add_months({literal(start)}, {test_months})"
            )
            if not test_df.isEmpty() and (
                examples := Examples.prepare(train_df, settings.max_bins)
            ):
                jobs.append(partial(run_fold, start, examples, test_df))
        fold_results = run_in_parallel(spark, *jobs)
    return create_local_df(spark, fold_results, struct(fold_start=DATE, **METRIC_TYPES))


def tune_forest(
    df: DataFrame,
    test_start: date,
    best_model: SavedModel,
    settings: ForestSettings = DEFAULT_FOREST,
    depths: Sequence[int] = TUNING_DEPTHS,
    leaf_sizes: Sequence[int] = TUNING_LEAF_ROWS,
) -> DataFrame:
    """Grid-search tree depth and leaf size, and save the forest with the lowest Brier score.

    Ties go to the simpler forest.
    """

    def run_trial(depth: int, leaf_size: int) -> tuple[RatingModel, EvaluationMetrics]:
        model = examples.fit(
            replace(settings, max_depth=depth, min_leaf_rows=leaf_size)
        )
        return model, evaluate(model, model.score(test_df))

    spark = df.sparkSession
    with cached(df):
        train_df, test_df = split_by_date(df, test_start)
        examples = (
            None if test_df.isEmpty() else Examples.prepare(train_df, settings.max_bins)
        )
        grid_simplest_first = product(sorted(depths), sorted(leaf_sizes, reverse=True))
        jobs = (
            [partial(run_trial, *params) for params in grid_simplest_first]
            if examples
            else []
        )
        trials = run_in_parallel(spark, *jobs)
    ranked = sorted(trials, key=lambda result: result[1].brier)
    if ranked:
        best_model.save(ranked[0][0])
    result_rows = [
        (model.settings.max_depth, model.settings.min_leaf_rows, *metrics, rank == 0)
        for rank, (model, metrics) in enumerate(ranked)
    ]
    schema = struct(
        max_depth=INT, min_leaf_rows=INT, **METRIC_TYPES, is_best=BooleanType()
    )
    return create_local_df(spark, result_rows, schema).drop("baseline_accuracy")
