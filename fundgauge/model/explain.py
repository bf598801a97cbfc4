"""Permutation importance and Shapley values, computed by scoring perturbed copies of the input."""

import math
from collections import Counter

from pyspark.sql import DataFrame

from fundgauge.functions.numbers import snap_to_zero
from fundgauge.functions.ratings import brier_score
from fundgauge.functions.sql import exprs, literal, over
from fundgauge.model.forest import RatingModel, importance_ranks
from fundgauge.operators.ordered import with_position
from fundgauge.schemas import BAR_KEY, DOUBLE, FEATURES, INT, LONG, STRING, struct
from fundgauge.session import cached
from fundgauge.sources.inputs import create_local_df

MAX_ROWS_PER_TASK = 250_000

PERMUTATION_SCHEMA = struct(
    feature=STRING,
    test_rows=LONG,
    intact_brier=DOUBLE,
    shuffled_brier=DOUBLE,
    importance=DOUBLE,
    importance_rank=INT,
)

EXPLANATION_SCHEMA = struct(
    fund_symbol=STRING,
    feature=STRING,
    feature_value=DOUBLE,
    recommendation=STRING,
    confidence=DOUBLE,
    baseline_confidence=DOUBLE,
    contribution=DOUBLE,
    contribution_rank=INT,
)


def _repartition_for_scoring(rows: DataFrame, row_count: int = 1) -> DataFrame:
    """Repartition to one partition per core, or more for a large ``row_count``.

    Spark does not account for the downstream scoring cost when it sizes partitions.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    partitions_per_core = max(math.ceil(row_count / (MAX_ROWS_PER_TASK * cores)), 1)
    return rows.repartition(partitions_per_core * cores, *BAR_KEY)


def with_shuffled_features(rows: DataFrame, seed: int) -> DataFrame:
    """Add a ``shuffled`` struct with another row's features, using each row exactly once.

    Rows are ordered by a seeded hash of their key. Each gets the features of the next row,
    wrapping around at the end.
    """
    hashed = rows.selectExpr("*", f"xxhash64({seed}, {', '.join(BAR_KEY)}) AS lot")
    indexed = with_position(hashed, [], ["lot", *BAR_KEY])
    shifted = indexed.selectExpr(
        "pmod(position - 1, group_rows) AS position",
        f"struct({', '.join(FEATURES)}) AS shuffled",
    )
    return indexed.join(shifted, "position").selectExpr(*rows.columns, "shuffled")


def permutation_importance(
    model: RatingModel | None, test_df: DataFrame, seed: int = 42
) -> DataFrame:
    """Measure the increase in Brier score on ``test_df`` when each feature is shuffled in turn.

    The original rows and all 11 shuffled variants are scored in a single pass.
    """
    spark = test_df.sparkSession
    if model is None:
        return create_local_df(spark, [], PERMUTATION_SCHEMA)
    variant_names = ", ".join(f"'{name}'" for name in ("intact", *FEATURES))
    feature_exprs = [
        f"if(variant = '{name}', shuffled.{name}, {name}) AS {name}"
        for name in FEATURES
    ]
    with cached(test_df):
        row_count = test_df.count()
        paired = _repartition_for_scoring(
            with_shuffled_features(test_df, seed), row_count
        )
    exploded = paired.selectExpr("*", f"explode(array({variant_names})) AS variant")
    variants = exploded.selectExpr("variant", "label", *feature_exprs)
    # Decimal sums are order-independent, so a feature with no effect has an importance of exactly 0.
    brier_sql = f"cast({brier_score('probabilities', 'label')} AS decimal(18,16))"
    variant_metrics = (
        model.score(variants)
        .groupBy("variant")
        .agg(
            *exprs(
                "count(*) AS test_rows", f"double(sum({brier_sql})) / count(*) AS brier"
            )
        )
        .collect()
    )
    brier = {row.variant: row.brier for row in variant_metrics}
    importance = {
        name: brier[name] - brier["intact"] for name in FEATURES if variant_metrics
    }
    rows = [
        (
            name,
            variant_metrics[0].test_rows,
            brier["intact"],
            brier[name],
            importance[name],
            rank,
        )
        for name, rank in importance_ranks(importance).items()
    ]
    return create_local_df(spark, rows, PERMUTATION_SCHEMA)


def _shapley_weights() -> list[Counter]:
    """Return, per feature, the weight of each coalition in its mean marginal contribution.

    The sampled permutations are all rotations of the feature order and their reverses. Each
    feature therefore appears in every position equally often and precedes every other feature
    half of the time. Coalitions are encoded as bitmasks.
    """
    num_features = len(FEATURES)
    rotations = [
        [(start + step) % num_features for step in range(num_features)]
        for start in range(num_features)
    ]
    permutations = rotations + [rotation[::-1] for rotation in rotations]
    weights = [Counter() for _ in FEATURES]
    for permutation in permutations:
        coalition = 0
        for feature in permutation:
            weights[feature][coalition] -= 1 / len(permutations)
            coalition |= 1 << feature
            weights[feature][coalition] += 1 / len(permutations)
    return weights


def explain_ratings(model: RatingModel | None, rows: DataFrame) -> DataFrame:
    """Decompose each fund's confidence into per-feature contributions using sampled Shapley values.

    ``baseline_confidence`` is the probability of the fund's predicted class with every feature set
    to its training mean. The baseline plus the 11 contributions sums exactly to ``confidence``.
    The contributions are exact Shapley values when feature interactions are at most pairwise.
    """
    if model is None:
        return create_local_df(rows.sparkSession, [], EXPLANATION_SCHEMA)
    weights = _shapley_weights()
    masks = sorted({mask for feature_weights in weights for mask in feature_weights})
    # Predict first, so that only the predicted class's probability is collected for each coalition.
    exploded = model.score(_repartition_for_scoring(rows)).selectExpr(
        *rows.columns,
        "predicted_label",
        f"explode(array({', '.join(map(str, masks))})) AS mask",
    )
    masked = exploded.selectExpr(
        "fund_symbol",
        "mask",
        "predicted_label AS rated",
        *(
            f"if(getbit(mask, {bit}) = 1, {name}, {literal(mean)}) AS {name}"
            for bit, (name, mean) in enumerate(
                zip(FEATURES, model.scaler.means, strict=True)
            )
        ),
    )
    prediction_struct = (
        f"struct(predicted_label, recommendation, confidence, {', '.join(FEATURES)})"
    )
    coalition_probabilities = (
        model.score(masked)
        .groupBy("fund_symbol")
        .agg(
            *exprs(
                f"max_by({prediction_struct}, mask) AS own",
                "sort_array(collect_list(struct(mask, probabilities[rated] AS p))) AS blends",
            )
        )
        .selectExpr("fund_symbol", "own.*", "blends.p AS p")
    )
    feature_structs = ", ".join(
        f"struct('{name}' AS feature, {name} AS feature_value,"
        f" array({', '.join(literal(feature_weights[mask]) for mask in masks)}) AS weights)"
        for name, feature_weights in zip(FEATURES, weights, strict=True)
    )
    rank_window = over(["fund_symbol"], ["abs(contribution) DESC", "feature"])
    return (
        coalition_probabilities.selectExpr("*", f"inline(array({feature_structs}))")
        .selectExpr(
            "*",
            "p[0] AS baseline_confidence",
            "aggregate(zip_with(p, weights, (a, b) -> a * b), 0D, (a, b) -> a + b) AS effect",
        )
        .selectExpr("*", f"{snap_to_zero('effect')} AS contribution")
        .selectExpr("*", f"row_number() {rank_window} AS contribution_rank")
        .selectExpr(*EXPLANATION_SCHEMA.names)
    )
