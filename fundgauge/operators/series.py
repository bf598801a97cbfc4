"""Window specifications and helpers for per-fund time series.

They expect tables with one row per fund and date. The number of dates then bounds the size of
every window partition, regardless of how often a fund's prices were delivered.
"""

import math

from pyspark.sql import DataFrame

from fundgauge.functions.sql import FULL_PARTITION_FRAME, CUMULATIVE_FRAME, over
from fundgauge.schemas import BAR_KEY
from fundgauge.session import estimate_size_bytes, get_shuffle_partitions

DATE_WINDOW = over(["fund_symbol"], ["date"])
CUMULATIVE_WINDOW = over(["fund_symbol"], ["date"], CUMULATIVE_FRAME)
FULL_HISTORY_WINDOW = over(["fund_symbol"], ["date"], FULL_PARTITION_FRAME)

# In bytes of compressed price data. Sorting a task's indicators takes about 30 times as much.
MAX_BYTES_PER_TASK = 6 << 20
MIN_BYTES_PER_TASK = 256 << 10


def estimate_history_partitions(prices: DataFrame) -> int:
    """Estimate the partition count for computing and writing indicators from bars or deliveries.

    Spark would size partitions from the narrow input rows, ignoring the much wider output rows.
    """
    spark = prices.sparkSession
    cores = spark.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(prices) or 1
    waves = math.ceil(size_bytes / (MAX_BYTES_PER_TASK * cores))
    # Cap the count, since Spark reports a very large size when it has no estimate.
    return min(
        waves * cores,
        math.ceil(size_bytes / MIN_BYTES_PER_TASK),
        8 * get_shuffle_partitions(spark),
    )


def repartition_by_fund(bars: DataFrame) -> DataFrame:
    """Repartition bars by fund into :func:`estimate_history_partitions` partitions."""
    return bars.repartition(estimate_history_partitions(bars), "fund_symbol")


def forward_fill_sql(value: str) -> str:
    """Return SQL for the fund's latest non-null ``value`` up to the current row."""
    return f"last({value}, true) {CUMULATIVE_WINDOW}"


def fill_gaps_sql(value: str) -> str:
    """Return SQL that forward-fills ``value``, then backfills any leading nulls.

    Only rows before a fund's first non-null value need a backfill, and they all take that first
    value. Both directions therefore share one sort.
    """
    return f"coalesce({forward_fill_sql(value)}, first({value}, true) {FULL_HISTORY_WINDOW})"


def as_of_join(probes: DataFrame, history: DataFrame, on: str) -> DataFrame:
    """Join each probe row to its fund's latest non-null ``history`` values as of column ``on``.

    Both sides are unioned and sorted by date, which avoids pairing a probe with every earlier row.
    Columns are filled independently, so wrap values that must come from the same row in a struct.
    """
    value_cols = [name for name in history.columns if name not in BAR_KEY]
    probe_rows = probes.selectExpr("fund_symbol", f"{on} AS date", "struct(*) AS probe")
    as_of_window = over(["fund_symbol"], ["date", "is_probe"], CUMULATIVE_FRAME)
    return (
        history.unionByName(probe_rows, allowMissingColumns=True)
        .selectExpr("*", "probe IS NOT NULL AS is_probe")
        .selectExpr(
            "probe",
            *(f"last({name}, true) {as_of_window} AS {name}" for name in value_cols),
        )
        .filter("probe IS NOT NULL")
        .selectExpr("probe.*", *value_cols)
    )
