"""Queries for model training, scoring, evaluation and explanation, and for fund clustering."""

import logging
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from fundgauge.model import evaluation, explain, peers
from fundgauge.operators.bars import filter_to_catalog
from fundgauge.operators.features import get_latest_complete_rows, training_rows
from fundgauge.operators.metrics import TRAINING_WINDOW_ROWS
from fundgauge.queries.workspace import (
    AS_OF,
    BENCHMARK_FUND,
    RUN_TIME,
    get_saved_model,
    create_scratch_store,
)
from fundgauge.schemas import BAR_KEY
from fundgauge.session import materialize
from fundgauge.sources.inputs import read_input
from fundgauge.store.tables import CORE_TABLES

log = logging.getLogger(__name__)

TEST_START = date(2025, 3, 1)
FOLD_STARTS = (date(2024, 10, 1), date(2025, 1, 1), date(2025, 4, 1))


def _read_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "fund_metrics")


def _read_rows_without_lookahead(spark: SparkSession, folder: str) -> DataFrame:
    return training_rows(_read_metrics(spark, folder), lookahead=False)


def fund_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster funds into five peer groups by their latest indicators, regardless of category."""
    return peers.fund_clusters(get_latest_complete_rows(_read_metrics(spark, folder)))


def similar_funds_approx(
    spark: SparkSession, folder: str, block_funds: int = peers.FUNDS_PER_BLOCK
) -> DataFrame:
    """Find the five nearest neighbors of each scorable fund by its latest indicators."""
    latest_features = get_latest_complete_rows(_read_metrics(spark, folder))
    return peers.find_similar_funds(latest_features, block_funds=block_funds)
