"""Build model features and labels from stored metrics, independently for each fund."""

from pyspark.sql import DataFrame

from fundgauge.functions.numbers import safe_divide, relative_change
from fundgauge.functions.ratings import (
    HORIZON_BARS,
    MOVE_THRESHOLD,
    STRONG_MOVE_THRESHOLD,
    class_name,
    classify_return,
)
from fundgauge.functions.sql import exprs, matching_condition_names
from fundgauge.operators.metrics import get_recent_metrics_per_fund
from fundgauge.operators.series import (
    FULL_HISTORY_WINDOW,
    DATE_WINDOW,
    as_of_join,
    forward_fill_sql,
    fill_gaps_sql,
)
from fundgauge.operators.skew import skew_aware_join
from fundgauge.schemas import BAR_KEY, FEATURES, MEASURES, RATING_KEY, TREND_RATIOS

# Number of most recent rows per fund to search for feature values at scoring time.
SCORING_ROWS = 300

HAS_ALL_FEATURES = " AND ".join(f"{feature} IS NOT NULL" for feature in FEATURES)
IS_TRAINABLE = f"label IS NOT NULL AND {HAS_ALL_FEATURES}"

# SQL expressions for the 11 row-level features, as doubles.
ROW_FEATURE_EXPRS = (
    *(f"double({name}) AS {name}" for name in MEASURES),
    *(f"{safe_divide(*operands)} AS {name}" for name, operands in TREND_RATIOS.items()),
)


def compute_row_features(metrics: DataFrame) -> DataFrame:
    """Return the key, ``close_price`` and features of each metric row, without filling nulls."""
    return metrics.selectExpr(*BAR_KEY, "close_price", *ROW_FEATURE_EXPRS)


def build_features(metrics: DataFrame, lookahead: bool = True) -> DataFrame:
    """Return the forward-filled price and features of each metric row.

    With ``lookahead``, leading nulls are backfilled from the fund's first non-null value, and
    ``lookahead_fills`` counts each row's backfilled features. Ratios are computed before filling.
    """
    column_exprs = {
        "close_price": "double(close_price)",
        **{name: name for name in FEATURES},
    }
    backfill_template = (
        f"first({{}}, true) {FULL_HISTORY_WINDOW}" if lookahead else "double(NULL)"
    )
    # Repartition before casting: the stored decimals are much smaller to shuffle than doubles.
    fill_values_df = compute_row_features(
        metrics.repartition("fund_symbol")
    ).selectExpr(
        *BAR_KEY,
        *(
            f"{forward_fill_sql(expr)} AS older_{name}"
            for name, expr in column_exprs.items()
        ),
        *(
            f"{backfill_template.format(expr)} AS first_{name}"
            for name, expr in column_exprs.items()
        ),
    )
    backfill_flags = [
        f"int(older_{name} IS NULL AND first_{name} IS NOT NULL)" for name in FEATURES
    ]
    return fill_values_df.selectExpr(
        *BAR_KEY,
        *(f"coalesce(older_{name}, first_{name}) AS {name}" for name in column_exprs),
        f"{' + '.join(backfill_flags)} AS lookahead_fills",
    )


def with_labels(
    df: DataFrame,
    *,
    horizon: int = HORIZON_BARS,
    move: float = MOVE_THRESHOLD,
    strong_move: float = STRONG_MOVE_THRESHOLD,
    unknown_label: int | None = None,
) -> DataFrame:
    """Add ``exit_date, future_return, label`` based on the ``close_price`` ``horizon`` rows ahead.

    Rows with a null future return get ``unknown_label``, which defaults to null.
    """
    label_expr = classify_return("future_return", move, strong_move)
    if unknown_label is not None:
        label_expr = f"coalesce({label_expr}, {unknown_label})"
    return (
        df.selectExpr(
            "*",
            f"lead(date, {horizon}) {DATE_WINDOW} AS exit_date",
            f"lead(close_price, {horizon}) {DATE_WINDOW} AS exit_price",
        )
        .selectExpr(
            "*", f"{relative_change('exit_price', 'close_price')} AS future_return"
        )
        .selectExpr("* EXCEPT (exit_price)", f"{label_expr} AS label")
    )


def label_metrics(metrics: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each metric row's key, ``extra_cols`` and label columns, using gap-filled prices."""
    filled_df = metrics.selectExpr(
        *BAR_KEY, *extra_cols, f"{fill_gaps_sql('close_price')} AS close_price"
    )
    return with_labels(filled_df).drop("close_price")


def compute_return_labels(metrics: DataFrame) -> DataFrame:
    """Compute each metric row's five-row forward return, class label and class name."""
    return label_metrics(metrics).selectExpr(
        "*", f"{class_name('label')} AS label_name"
    )


def training_rows(metrics: DataFrame, lookahead: bool = True) -> DataFrame:
    """Return the key, features, exit date, future return and label of complete, labelled rows.

    Without ``lookahead``, rows that would need backfilling are excluded, which avoids look-ahead
    bias when evaluating the model.
    """
    labelled_df = with_labels(build_features(metrics, lookahead)).filter(IS_TRAINABLE)
    return labelled_df.drop("close_price", "lookahead_fills")


def training_set(metrics: DataFrame) -> DataFrame:
    """Build the labelled training set. Raise ``ValueError`` if ``metrics`` is empty."""
    if metrics.isEmpty():
        raise ValueError("The metrics table is empty: collect metrics before training")
    return training_rows(metrics).drop("exit_date")


def compute_run_counts(metrics: DataFrame) -> DataFrame:
    """Count stored, labelled and trainable rows per fund, plus a grand total row."""
    fund_counts_df = (
        with_labels(build_features(metrics))
        .groupBy("fund_symbol")
        .agg(
            *exprs(
                "count(*) AS metric_rows",
                "count(label) AS labelled_rows",
                f"count_if({IS_TRAINABLE}) AS training_rows",
                "min(date) AS first_date",
                "max(date) AS last_date",
            )
        )
    )
    stacked_df = fund_counts_df.selectExpr(
        "stack(2, 'fund', fund_symbol, 'total', 'ALL') AS (row_kind, fund_symbol)",
        "* EXCEPT (fund_symbol)",
    )
    empty_total_df = metrics.sparkSession.sql(
        "SELECT 'total' AS row_kind, 'ALL' AS fund_symbol"
    )
    count_cols = ("metric_rows", "labelled_rows", "training_rows")
    return (
        stacked_df.unionByName(empty_total_df, allowMissingColumns=True)
        .groupBy("row_kind", "fund_symbol")
        .agg(
            *exprs(
                *(f"coalesce(sum({name}), 0) AS {name}" for name in count_cols),
                "min(first_date) AS first_date",
                "max(last_date) AS last_date",
            )
        )
    )


def get_latest_feature_values(
    metrics: DataFrame, max_rows: int = SCORING_ROWS
) -> DataFrame:
    """Return each fund's latest non-null price and features within its last ``max_rows`` rows."""
    latest_value_exprs = [
        f"max_by({name}, CASE WHEN {name} IS NOT NULL THEN date END) AS {name}"
        for name in ("close_price", *FEATURES)
    ]
    return (
        compute_row_features(get_recent_metrics_per_fund(metrics, max_rows))
        .groupBy("fund_symbol")
        .agg(
            *exprs(
                "max(date) AS date", *latest_value_exprs, "int(count(*)) AS metric_rows"
            )
        )
    )


def get_latest_complete_rows(
    metrics: DataFrame, max_rows: int = SCORING_ROWS
) -> DataFrame:
    """Return one feature row per fund for scoring, excluding funds with a missing feature."""
    return (
        get_latest_feature_values(metrics, max_rows)
        .filter(HAS_ALL_FEATURES)
        .drop("metric_rows")
    )


def find_unscorable_funds(funds: DataFrame, latest_features: DataFrame) -> DataFrame:
    """Return the catalogued funds that cannot be scored, with their missing features.

    ``latest_features`` is the output of :func:`get_latest_feature_values`.
    """
    missing_features_expr = matching_condition_names(
        {name: f"{name} IS NULL" for name in FEATURES}
    )
    return (
        funds.join(
            latest_features.withColumnRenamed("fund_symbol", "symbol"), "symbol", "left"
        )
        .filter(f"NOT ({HAS_ALL_FEATURES})")
        .selectExpr(
            "symbol",
            "name",
            "if(metric_rows IS NULL, 'no_metrics', 'incomplete_features') AS reason",
            "coalesce(metric_rows, 0) AS metric_rows",
            f"{missing_features_expr} AS missing_features",
        )
    )


def point_in_time_features(recommendations: DataFrame, metrics: DataFrame) -> DataFrame:
    """Join each stored rating to its fund's latest features as of the rating date.

    Rating keys are deduplicated first, so features are looked up once per fund and date.
    """
    history_df = compute_row_features(metrics).selectExpr(
        *BAR_KEY, "date AS metric_date", *FEATURES
    )
    rating_keys_df = (
        recommendations.select(*RATING_KEY).filter("fund_symbol IS NOT NULL").distinct()
    )
    features_df = as_of_join(rating_keys_df, history_df, on="week_start")
    ratings_df = recommendations.select("id", *RATING_KEY, "recommendation")
    return skew_aware_join(ratings_df, features_df, RATING_KEY, "left").selectExpr(
        *ratings_df.columns, "metric_date", *FEATURES
    )
