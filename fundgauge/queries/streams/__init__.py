"""Streaming queries, each run until it has processed all available input."""

from pyspark.sql import DataFrame, SparkSession
from fundgauge.queries.workspace import get_saved_model, create_scratch_store
from fundgauge.sources.inputs import read_input, stream_input
from fundgauge.store import tables
from fundgauge.streaming import metrics, prices, ratings


def stream_bar_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert streaming bars into the settled bars table, handling duplicates and corrections."""
    store = create_scratch_store(spark, folder)
    prices.settle_bars(store, stream_input(spark, folder, "price_bars")).catch_up()
    return store.read(tables.SETTLED_BARS)


def stream_weekly_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate streaming daily bars into one bar per fund and week."""
    store = create_scratch_store(spark, folder)
    prices.roll_up_weeks(store, stream_input(spark, folder, "price_bars")).catch_up()
    return store.read(tables.WEEKLY_BARS)


def stream_price_files(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest CSV price files as their lines arrive and return the load ledger."""
    store = create_scratch_store(spark, folder)
    prices.ingest_price_files(
        store, stream_input(spark, folder, "price_lines")
    ).catch_up()
    return store.read(tables.FILE_LEDGER)


def stream_fetch_health(spark: SparkSession, folder: str) -> DataFrame:
    """Count failed and empty feed responses in sliding one-day windows."""
    store = create_scratch_store(spark, folder)
    prices.watch_feed(store, stream_input(spark, folder, "price_fetches")).catch_up()
    return prices.read_feed_health(store)


def stream_collect_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Update the indicators of funds in the catalog as new, late and corrected bars arrive."""
    store = create_scratch_store(spark, folder, tables.FUNDS)
    metrics.collect_continuously(
        store, stream_input(spark, folder, "price_bars")
    ).catch_up()
    return store.read(tables.FUND_METRICS).drop("created_at")


def stream_metrics_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Validate and upsert streaming metric records individually, then return the stored metrics."""
    store = create_scratch_store(spark, folder, tables.FUNDS, tables.FUND_METRICS)
    metrics.upsert_metric_records(
        store, stream_input(spark, folder, "metric_updates")
    ).catch_up()
    return metrics.read_metrics_with_sources(store)


def stream_return_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Update training labels incrementally as metric rows arrive."""
    store = create_scratch_store(spark, folder)
    metrics.maintain_labels(
        store, stream_input(spark, folder, "fund_metrics")
    ).catch_up()
    return store.read(tables.LABELS)


def stream_current_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Track each fund's current rating and whether it was an upgrade or a downgrade."""
    store = create_scratch_store(spark, folder)
    ratings.serve_current_ratings(
        store, stream_input(spark, folder, "recommendations")
    ).catch_up()
    return store.read(tables.CURRENT_RATINGS).drop("newest_two")


def stream_rating_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate streaming ratings against streaming prices once the next five bars have arrived."""
    store = create_scratch_store(spark, folder)
    streams = (
        stream_input(spark, folder, name) for name in ("recommendations", "price_bars")
    )
    ratings.settle_outcomes(store, *streams).catch_up()
    return store.read(tables.OUTCOMES)
