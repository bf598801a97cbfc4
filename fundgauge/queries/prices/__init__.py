"""Queries for reading, loading and auditing raw prices."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from fundgauge.operators import bars
from fundgauge.plans import prices
from fundgauge.queries.workspace import AS_OF, create_scratch_store
from fundgauge.schemas import BAR_KEY
from fundgauge.sources.inputs import read_input, read_inputs
from fundgauge.store import tables


def fetched_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the bars from raw feed responses, dated in each exchange's local time zone."""
    fetches = read_input(spark, folder, "price_fetches")
    return prices.unpack_responses(create_scratch_store(spark, folder), fetches)


def merge_price_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Merge landed bars, new feed responses and CSV exports into one price history table."""
    store = create_scratch_store(spark, folder)
    sources = read_inputs(spark, folder, "price_bars", "price_fetches", "price_lines")
    prices.merge_price_sources(store, *sources)
    return store.read(tables.MERGED_PRICES)
