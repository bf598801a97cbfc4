"""Operators that derive ratings from class probabilities, report them and track their history."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, desc

from fundgauge.functions.numbers import finite_or_null, safe_divide
from fundgauge.functions.ratings import (
    CLASSES,
    HOLD,
    class_change,
    class_name,
    class_number,
    most_probable_class,
)
from fundgauge.functions.sql import CUMULATIVE_FRAME, exprs, literal, over
from fundgauge.functions.text import padded, percentage
from fundgauge.operators.skew import skew_aware_join, get_latest_per_key
from fundgauge.operators.validation import (
    SCORE_KEY_RULES,
    validate_rows,
    with_fund_name,
)
from fundgauge.schemas import CONFIDENCE, PRICE, RATING_KEY

LATEST_ROWS = 50
RERUN_ORDER = ("created_at", "id")
RATING_NUMERIC_TYPES = {"confidence": CONFIDENCE, "current_price": PRICE}

IS_BUY = f"rated_class > {HOLD}"
IS_SELL = f"rated_class < {HOLD}"

_WEEK_WINDOW = over(["fund_symbol"], ["week_start"])
_HAS_VALID_PROBABILITIES = f"""
    size(classes) > 0 AND size(classes) = size(probabilities)
    AND size(classes) = size(array_distinct(classes))
    AND forall(classes, c -> c BETWEEN {CLASSES[0]} AND {CLASSES[-1]})
    AND forall(probabilities, p -> p BETWEEN 0 AND 1)"""
_SCORE_RULES = {**SCORE_KEY_RULES, "unusable_probabilities": "confidence IS NULL"}


def _rate_scores(scores: DataFrame, funds: DataFrame, as_of: date) -> DataFrame:
    """Add the fund name and rating to each score; invalid probabilities give a null rating."""
    predicted_label = class_name("predicted")
    return (
        with_fund_name(scores, funds)
        .selectExpr(
            "*",
            f"{_HAS_VALID_PROBABILITIES} AS usable",
            f"{most_probable_class('probabilities', 'classes')} AS predicted",
        )
        .selectExpr(
            "* EXCEPT (usable, predicted)",
            f"{literal(as_of)} AS week_start",
            f"CASE WHEN usable THEN {predicted_label} END AS recommendation",
            "CASE WHEN usable THEN array_max(probabilities) END AS confidence",
        )
    )


def build_fund_predictions(
    scores: DataFrame, funds: DataFrame, as_of: date
) -> DataFrame:
    """Return a rating dated ``as_of`` for each valid score whose fund is in the catalogue."""
    return (
        _rate_scores(scores, funds, as_of)
        .filter("fund_name IS NOT NULL AND confidence IS NOT NULL")
        .selectExpr(
            "score_id",
            "fund_symbol",
            "fund_name",
            "date",
            f"{finite_or_null('current_price')} AS current_price",
            "week_start",
            "recommendation",
            "confidence",
        )
    )


def validate_scores(scores: DataFrame, funds: DataFrame, as_of: date) -> DataFrame:
    """Convert external scores to ratings, validate them and cast them to their storage types."""
    return validate_rows(
        _rate_scores(scores, funds, as_of),
        ["score_id"],
        _SCORE_RULES,
        RATING_NUMERIC_TYPES,
    )


def with_fund_details(recommendations: DataFrame, funds: DataFrame) -> DataFrame:
    """Add each rating's catalogue entry as a ``funds`` struct, which is null if unmatched."""
    details = funds.selectExpr(
        "symbol AS fund_symbol", "struct(name, category) AS funds"
    )
    joined = skew_aware_join(recommendations, details, ["fund_symbol"], "left")
    return joined.selectExpr(*recommendations.columns, "funds")


def get_latest_recommendations(
    recommendations: DataFrame, funds: DataFrame, limit: int = LATEST_ROWS
) -> DataFrame:
    """Return the ``limit`` most recently stored ratings with fund names and a 1-based position."""
    order = "created_at DESC, fund_symbol NULLS LAST, id DESC"
    latest = (
        recommendations.orderBy(
            desc("created_at"), asc_nulls_last("fund_symbol"), desc("id")
        )
        .limit(limit)
        .selectExpr("*", f"row_number() OVER (ORDER BY {order}) AS position")
    )
    fund_names = funds.selectExpr("symbol AS fund_symbol", "name AS fund_name").join(
        latest, "fund_symbol", "left_semi"
    )
    leading_cols = ("id", "position", "fund_symbol", "fund_name")
    return latest.join(fund_names, "fund_symbol", "left").selectExpr(
        *leading_cols, f"* EXCEPT ({', '.join(leading_cols)})"
    )


def get_latest_run_ratings(recommendations: DataFrame, funds: DataFrame) -> DataFrame:
    """Return each catalogued fund's latest rating in the most recent run, with ``fund_name``."""
    latest_week = recommendations.selectExpr("max(week_start)").scalar()
    latest_run = recommendations.filter(col("week_start") == latest_week)
    return get_latest_per_key(latest_run, RATING_KEY, RERUN_ORDER).join(
        funds.selectExpr("symbol AS fund_symbol", "name AS fund_name"), "fund_symbol"
    )


def format_report_lines(ratings: DataFrame) -> DataFrame:
    """Format the three weekly report lines per rating; a line is null if its value is missing."""
    return ratings.selectExpr(
        *RATING_KEY,
        f"concat({padded('fund_symbol', 8)}, ' - ', fund_name) AS title_line",
        f"""concat('  Recommendation: ', {padded("recommendation", 12)},
                   ' (Confidence: ', {percentage("confidence")}, ')') AS rating_line""",
        "concat('  Current Price: $', string(current_price)) AS price_line",
    )


def compact_recommendations(recommendations: DataFrame) -> DataFrame:
    """Keep the latest row per fund and run date, adding the group's row count and a conflict flag.

    Rows with a null symbol are never deduplicated.
    """
    keyed = recommendations.selectExpr(
        "*", "CASE WHEN fund_symbol IS NULL THEN id END AS loner"
    )
    return get_latest_per_key(
        keyed,
        [*RATING_KEY, "loner"],
        RERUN_ORDER,
        group_rows="count(*)",
        conflicting="min(recommendation) != max(recommendation)",
    ).drop("loner")


def settled_ratings(recommendations: DataFrame) -> DataFrame:
    """Keep the latest valid rating per fund and run date, encoded as ``rated_class``."""
    ratings = recommendations.selectExpr(
        *RATING_KEY,
        f"{class_number('recommendation')} AS rated_class",
        "confidence",
        *RERUN_ORDER,
    )
    valid = ratings.filter("fund_symbol IS NOT NULL AND rated_class IS NOT NULL")
    return get_latest_per_key(valid, RATING_KEY, RERUN_ORDER)


def get_current_ratings(ratings: DataFrame) -> DataFrame:
    """Return each fund's latest deduplicated rating and its change from the previous one.

    ``newest_two`` holds both ratings in full, which is all the state an incremental update needs.
    """
    recency = f"row_number() {over(['fund_symbol'], ['week_start DESC'])} AS recency"
    rating_struct = (
        f"struct(week_start, rated_class, confidence, {', '.join(RERUN_ORDER)})"
    )
    current_class = "newest_two[0].rated_class"
    previous_class = "get(newest_two, 1).rated_class"
    return (
        ratings.selectExpr("*", recency)
        .filter("recency <= 2")
        .groupBy("fund_symbol")
        .agg(*exprs(f"sort_array(collect_list({rating_struct}), false) AS newest_two"))
        .selectExpr(
            "fund_symbol",
            "newest_two[0].week_start AS week_start",
            f"{class_name(current_class)} AS recommendation",
            "newest_two[0].confidence AS confidence",
            f"{class_name(previous_class)} AS previous_recommendation",
            f"{class_change(current_class, previous_class)} AS change_type",
            "newest_two",
        )
    )


def compute_rating_periods(ratings: DataFrame) -> DataFrame:
    """Collapse each fund's consecutive equal ratings into SCD Type 2 periods.

    Expects deduplicated ratings. ``change_type`` is the change that started the period.
    """
    cumulative_window = over(["fund_symbol"], ["week_start"], CUMULATIVE_FRAME)
    period_window = over(["fund_symbol"], ["valid_from"])
    periods = (
        ratings.selectExpr("*", f"lag(rated_class) {_WEEK_WINDOW} AS class_before")
        .selectExpr(
            "*",
            f"max(CASE WHEN NOT rated_class <=> class_before THEN week_start END) {cumulative_window}"
            " AS valid_from",
        )
        .groupBy("fund_symbol", "valid_from", "rated_class")
        .agg(
            *exprs(
                "min_by(class_before, week_start) AS class_before",
                "int(count(*)) AS ratings",
                "avg(double(confidence)) AS mean_confidence",
            )
        )
    )
    return periods.selectExpr(
        "fund_symbol",
        "valid_from",
        f"lead(valid_from) {period_window} AS valid_to",
        f"{class_name('rated_class')} AS recommendation",
        f"{class_change('rated_class', 'class_before')} AS change_type",
        "ratings",
        "mean_confidence",
    )


def densify_class_matrix(counts: DataFrame, row_col: str, column_col: str) -> DataFrame:
    """Expand ``counts`` to all 25 class pairs, filling missing pairs with zeros."""
    num_classes = len(CLASSES)
    pairs = counts.sparkSession.range(
        0, num_classes * num_classes, numPartitions=1
    ).selectExpr(
        f"int(id DIV {num_classes}) AS {row_col}",
        f"int(id % {num_classes}) AS {column_col}",
    )
    return pairs.join(counts, [row_col, column_col], "left").fillna(0)


def count_rating_transitions(ratings: DataFrame) -> DataFrame:
    """Build the transition matrix of deduplicated ratings, with a distinct fund count per cell."""
    counts = (
        ratings.selectExpr(
            "fund_symbol",
            "rated_class AS from_class",
            f"lead(rated_class) {_WEEK_WINDOW} AS to_class",
        )
        .filter("to_class IS NOT NULL")
        .groupBy("from_class", "to_class")
        .agg(
            *exprs(
                "count(*) AS transitions", "count(DISTINCT fund_symbol) AS fund_count"
            )
        )
    )
    share = safe_divide("transitions", f"sum(transitions) {over(['from_class'])}")
    return densify_class_matrix(counts, "from_class", "to_class").selectExpr(
        "*", f"{share} AS share"
    )


def compute_category_consensus(ratings: DataFrame, funds: DataFrame) -> DataFrame:
    """Aggregate ratings by run date and category, and pick each group's strongest buy."""
    sort_key = "struct(-rated_class, confidence IS NULL, -confidence, fund_symbol)"
    return (
        ratings.join(
            funds.selectExpr("symbol AS fund_symbol", "category"), "fund_symbol"
        )
        .groupBy("week_start", "category")
        .agg(
            *exprs(
                "count(*) AS rated_funds",
                f"count_if({IS_BUY}) AS buy_funds",
                f"count_if({IS_SELL}) AS sell_funds",
                "avg(rated_class) AS mean_class",
                f"min(CASE WHEN {IS_BUY} THEN {sort_key} END).fund_symbol AS top_symbol",
            )
        )
    )
