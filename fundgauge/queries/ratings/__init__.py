"""Queries for storing, listing and reporting ratings, and for evaluating their outcomes."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from fundgauge.operators import outcomes, ratings
from fundgauge.operators.bars import get_latest_bars
from fundgauge.queries.workspace import AS_OF, RUN_TIME, create_scratch_store
from fundgauge.session import materialize
from fundgauge.sources.inputs import read_input, read_inputs
from fundgauge.store import tables


def _read_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.settled_ratings(read_input(spark, folder, "recommendations"))


def predictions_with_fund(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Convert an external model's class probabilities to ratings with confidence and fund name."""
    scores, funds = read_inputs(spark, folder, "pending_scores", "funds")
    return ratings.build_fund_predictions(scores, funds, as_of)


def recommendations_with_fund(spark: SparkSession, folder: str) -> DataFrame:
    """Join fund name and category to the full rating history, keeping unmatched ratings."""
    enriched_df = ratings.with_fund_details(
        *read_inputs(spark, folder, "recommendations", "funds")
    )
    return enriched_df.selectExpr(
        "* EXCEPT (funds)", "funds.name AS fund_name", "funds.category"
    )


def latest_recommendations(
    spark: SparkSession, folder: str, rows: int = ratings.LATEST_ROWS
) -> DataFrame:
    """Return the most recently stored ratings with their fund names."""
    recommendations, funds = read_inputs(spark, folder, "recommendations", "funds")
    return ratings.get_latest_recommendations(recommendations, funds, rows)


def rating_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Return each fund's upgrades and downgrades, with the validity period of each rating."""
    return ratings.compute_rating_periods(_read_ratings(spark, folder))


def rating_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Count the transitions between consecutive ratings."""
    return ratings.count_rating_transitions(_read_ratings(spark, folder))


def category_consensus(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate ratings by run and category, including each category's top pick."""
    return ratings.compute_category_consensus(
        _read_ratings(spark, folder), read_input(spark, folder, "funds")
    )


def recommendation_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each historical rating with the fund's realized return over the next five bars."""
    bars = get_latest_bars(read_input(spark, folder, "price_bars"))
    return outcomes.compute_rating_outcomes(_read_ratings(spark, folder), bars)


def recommendation_confusion(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the rating confusion matrix, with precision and recall on the diagonal."""
    return outcomes.compute_confusion_matrix(recommendation_outcomes(spark, folder))


def confidence_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Measure whether higher-confidence ratings were more accurate."""
    return outcomes.compute_confidence_calibration(
        recommendation_outcomes(spark, folder)
    )


def rating_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest a weekly portfolio of buy-rated funds against a baseline of all rated funds."""
    return outcomes.run_backtest(recommendation_outcomes(spark, folder))


def rating_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate trades that open on a buy rating and close on a sell, with each trade's result."""
    bars = get_latest_bars(read_input(spark, folder, "price_bars"))
    return outcomes.simulate_trades(_read_ratings(spark, folder), bars)
