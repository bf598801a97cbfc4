"""Queries for initializing the store and for writing and reading funds and metrics."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from fundgauge.operators import metrics, validation
from fundgauge.plans import prices, upkeep
from fundgauge.queries.workspace import (
    AS_OF,
    BENCHMARK_FUND,
    RUN_TIME,
    create_scratch_store,
)
from fundgauge.sources.inputs import read_input, read_inputs
from fundgauge.store.tables import COLLECTED_ROWS, FUND_METRICS, FUNDS


def constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Count the incoming rows that violate each store constraint, without writing anything."""
    table_names = ("fund_listings", "metric_updates", "pending_scores", "funds")
    return validation.constraint_violations(*read_inputs(spark, folder, *table_names))


def recent_metrics(
    spark: SparkSession, folder: str, rows: int = metrics.RECENT_ROWS
) -> DataFrame:
    """Return the latest stored metric rows for each fund."""
    return metrics.get_recent_metrics_per_fund(
        read_input(spark, folder, "fund_metrics"), rows
    )


def metrics_by_symbol(
    spark: SparkSession,
    folder: str,
    symbol: str | None = BENCHMARK_FUND,
    rows: int = metrics.RECENT_ROWS,
) -> DataFrame:
    """Return the latest stored metric rows for ``symbol``, or across all funds if it is None."""
    return metrics.get_latest_metrics(
        read_input(spark, folder, "fund_metrics"), symbol, rows
    )


def training_window(
    spark: SparkSession, folder: str, rows: int = metrics.TRAINING_WINDOW_ROWS
) -> DataFrame:
    """Return the latest stored metric rows across all funds, for fast retraining on recent data."""
    return metrics.get_latest_metrics(
        read_input(spark, folder, "fund_metrics"), rows=rows
    )


def metrics_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Report which funds' stored metrics lag their ingested prices or have gaps."""
    table_names = ("funds", "price_bars", "fund_metrics")
    return metrics.compute_metrics_freshness(*read_inputs(spark, folder, *table_names))
