"""Queries for technical indicators computed from raw prices, and indicator-based fund screens."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from fundgauge.functions.sql import literal
from fundgauge.operators import indicators, lookalikes, signals
from fundgauge.operators.as_known import build_audits, compute_point_in_time_metrics
from fundgauge.operators.bars import get_latest_bars
from fundgauge.queries.workspace import AS_OF, create_scratch_store
from fundgauge.sources.feed import explode_fetched_bars
from fundgauge.sources.inputs import read_input, read_inputs

LAST_REFRESH = datetime(2025, 6, 22)


def _read_bars(spark: SparkSession, folder: str) -> DataFrame:
    return get_latest_bars(read_input(spark, folder, "price_bars"))


def daily_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each bar's row number within its fund, and its daily return, gain and loss."""
    return indicators.with_daily_changes(_read_bars(spark, folder)).drop(
        "close", "volume"
    )


def technical_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Compute five returns, volatility, Sharpe ratio, RSI and two moving averages per bar."""
    return indicators.with_indicators(_read_bars(spark, folder))


def latest_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the latest indicators for each fund in the catalog directly from raw prices."""
    return indicators.compute_latest_indicators(
        _read_bars(spark, folder), read_input(spark, folder, "funds")
    )


def union_fund_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Compute metrics separately for each feed response and union them without deduplication."""
    return indicators.compute_metrics_per_response(
        explode_fetched_bars(read_input(spark, folder, "price_fetches"))
    )


def indicator_window_sweep(
    spark: SparkSession, folder: str, lengths: Sequence[int] = indicators.SWEEP_LENGTHS
) -> DataFrame:
    """Compute return, volatility, moving average and RSI for each window length."""
    return indicators.sweep_window_lengths(_read_bars(spark, folder), lengths)


def smoothed_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the recursively smoothed indicators: exponential moving averages and Wilder's RSI."""
    return indicators.compute_smoothed_indicators(_read_bars(spark, folder))


def indicators_as_known(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the point-in-time price, weekly return and 50-bar SMA as of each fund rating."""
    raw_bars, recommendations = read_inputs(
        spark, folder, "price_bars", "recommendations"
    )
    return compute_point_in_time_metrics(raw_bars, build_audits(recommendations))


def sma_crossovers(spark: SparkSession, folder: str) -> DataFrame:
    """Find the dates when the 50-bar SMA crossed the 200-bar SMA, with the forward return."""
    return signals.find_sma_crossovers(read_input(spark, folder, "fund_metrics"))


def rsi_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Find the periods when a fund stayed overbought or oversold, based on its stored RSI."""
    return signals.rsi_episodes(read_input(spark, folder, "fund_metrics"))


def category_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five funds in each category by latest Sharpe ratio."""
    return signals.find_category_leaders(
        *read_inputs(spark, folder, "funds", "fund_metrics")
    )


def correlated_fund_pairs(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Find same-category fund pairs with highly correlated daily returns over the past year."""
    funds = read_input(spark, folder, "funds")
    return lookalikes.correlated_fund_pairs(
        _read_bars(spark, folder), funds, lookalikes.SimilarityConfig(as_of)
    )


def lookalike_fund_groups(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Group correlated funds into connected components, each effectively a single exposure."""
    funds = read_input(spark, folder, "funds")
    return lookalikes.group_correlated_funds(
        _read_bars(spark, folder), funds, lookalikes.SimilarityConfig(as_of)
    )
