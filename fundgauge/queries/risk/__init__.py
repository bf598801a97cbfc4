"""Queries for the risk and relative performance of funds, categories and buy lists."""

from pyspark.sql import DataFrame, SparkSession

from fundgauge.operators import risk
from fundgauge.operators.allocation import compute_risk_parity_weights
from fundgauge.operators.bars import get_latest_bars
from fundgauge.operators.factors import compute_factor_loadings
from fundgauge.operators.ratings import settled_ratings
from fundgauge.queries.workspace import BENCHMARK_FUND
from fundgauge.sources.inputs import read_input, read_inputs


def _read_bars(spark: SparkSession, folder: str) -> DataFrame:
    return get_latest_bars(read_input(spark, folder, "price_bars"))


def fund_drawdowns(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each fund's maximum drawdown, with its peak, trough and recovery dates."""
    return risk.compute_max_drawdowns(_read_bars(spark, folder))


def benchmark_sensitivity(
    spark: SparkSession, folder: str, benchmark: str = BENCHMARK_FUND
) -> DataFrame:
    """Compute each fund's beta, correlation and tracking error against the benchmark fund."""
    return risk.compute_benchmark_sensitivity(_read_bars(spark, folder), benchmark)


def category_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each category's median daily return and compound it into a peer index."""
    return risk.compute_category_performance(
        _read_bars(spark, folder), read_input(spark, folder, "funds")
    )


def buy_list_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the one-week downside risk of each run's portfolio of buy-rated funds."""
    recommendations, metrics = read_inputs(
        spark, folder, "recommendations", "fund_metrics"
    )
    return risk.compute_buy_list_risk(settled_ratings(recommendations), metrics)


def buy_list_allocation(
    spark: SparkSession, folder: str, shrinkage: float = 0.1
) -> DataFrame:
    """Compute risk parity (equal risk contribution) weights for each run's buy-rated funds."""
    recommendations, metrics = read_inputs(
        spark, folder, "recommendations", "fund_metrics"
    )
    return compute_risk_parity_weights(
        settled_ratings(recommendations), metrics, shrinkage
    )


def return_factors(spark: SparkSession, folder: str, factors: int = 3) -> DataFrame:
    """Extract the leading common factors of daily returns and each fund's loadings on them."""
    return compute_factor_loadings(
        _read_bars(spark, folder), read_input(spark, folder, "funds"), factors
    )
