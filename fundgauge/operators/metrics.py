"""Queries on the stored metrics: latest rows and data freshness."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from fundgauge.functions.sql import exprs, over
from fundgauge.operators.bars import HAS_KEY
from fundgauge.schemas import BAR_KEY

RECENT_ROWS = 365
TRAINING_WINDOW_ROWS = 10_000


def get_recent_metrics_per_fund(
    metrics: DataFrame, rows: int = RECENT_ROWS
) -> DataFrame:
    """Return the latest ``rows`` rows per fund, ranked by ``recency`` (1 is the latest)."""
    recency_expr = f"row_number() {over(['fund_symbol'], ['date DESC'])} AS recency"
    return metrics.selectExpr("*", recency_expr).filter(f"recency <= {int(rows)}")


def get_latest_metrics(
    metrics: DataFrame, symbol: str | None = None, rows: int = RECENT_ROWS
) -> DataFrame:
    """Return the latest ``rows`` rows of one fund, or of the whole table if no symbol is given.

    Ties on date are broken by fund symbol.
    """
    if symbol:
        metrics = metrics.filter(col("fund_symbol") == symbol)
    return metrics.orderBy(desc("date"), "fund_symbol").limit(rows)


def compute_metrics_freshness(
    funds: DataFrame, deliveries: DataFrame, metrics: DataFrame
) -> DataFrame:
    """Reconcile each catalogued fund's metric dates against its delivered price dates.

    ``pending_dates`` counts price dates after the last metric row, ``missing_dates`` counts gaps
    between the first and last metric rows, and ``unbacked_dates`` counts metric rows with no price.
    """
    price_dates_df = deliveries.filter(HAS_KEY).selectExpr(
        *BAR_KEY, "true AS priced", "false AS stored"
    )
    metric_dates_df = metrics.selectExpr(*BAR_KEY, "false AS priced", "true AS stored")
    fund_window = over(["fund_symbol"])
    dates_df = (
        price_dates_df.unionByName(metric_dates_df)
        .groupBy(*BAR_KEY)
        .agg(*exprs("any(priced) AS priced", "any(stored) AS stored"))
        .selectExpr(
            "*",
            f"min(CASE WHEN stored THEN date END) {fund_window} AS first_stored",
            f"max(CASE WHEN stored THEN date END) {fund_window} AS last_stored",
        )
    )
    count_conditions = {
        "pending_dates": "last_stored IS NULL OR date > last_stored",
        "missing_dates": "NOT stored AND date BETWEEN first_stored AND last_stored",
        "unbacked_dates": "NOT priced",
    }
    freshness_df = dates_df.groupBy(*exprs("fund_symbol AS symbol")).agg(
        *exprs(
            "max(CASE WHEN priced THEN date END) AS last_bar_date",
            "max(last_stored) AS last_metric_date",
            *(
                f"count_if({condition}) AS {name}"
                for name, condition in count_conditions.items()
            ),
        )
    )
    return (
        funds.select("symbol")
        .join(freshness_df, "symbol", "left")
        .fillna(0, list(count_conditions))
    )
