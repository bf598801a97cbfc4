"""Screens over the stored indicators: crossovers, RSI extremes and category leaders."""

from pyspark.sql import DataFrame

from fundgauge.functions.sql import exprs, over
from fundgauge.operators.features import label_metrics
from fundgauge.operators.series import DATE_WINDOW, CUMULATIVE_WINDOW
from fundgauge.schemas import BAR_KEY
from fundgauge.session import materialize

OVERBOUGHT_RSI = 70
OVERSOLD_RSI = 30
LEADERS_PER_CATEGORY = 5


def find_sma_crossovers(metrics: DataFrame) -> DataFrame:
    """Return the rows where the 50-bar SMA crosses the 200-bar SMA, with their future return."""
    return (
        label_metrics(metrics, "sma_50", "sma_200")
        .filter("sma_50 != sma_200")
        .selectExpr("*", "if(sma_50 > sma_200, 'up', 'down') AS direction")
        .selectExpr("*", f"lag(direction) {DATE_WINDOW} AS direction_before")
        .filter("direction != direction_before")
        .selectExpr(
            *BAR_KEY,
            "direction",
            "sma_50",
            "sma_200",
            f"lag(date) {DATE_WINDOW} AS previous_crossover",
            "future_return",
        )
    )


def rsi_episodes(
    metrics: DataFrame,
    overbought: float = OVERBOUGHT_RSI,
    oversold: float = OVERSOLD_RSI,
) -> DataFrame:
    """Group each fund's consecutive overbought or oversold rows into episodes."""
    zone_expr = (
        f"CASE WHEN rsi_14 >= {overbought} THEN 'overbought'"
        f" WHEN rsi_14 <= {oversold} THEN 'oversold' END"
    )
    return (
        metrics.selectExpr(*BAR_KEY, "rsi_14", f"{zone_expr} AS rsi_zone")
        .selectExpr(
            "*",
            f"NOT rsi_zone <=> lag(rsi_zone) {DATE_WINDOW} AS enters",
            f"lead(date) {DATE_WINDOW} IS NULL AS is_newest",
        )
        .filter("rsi_zone IS NOT NULL")
        .selectExpr(
            "*",
            f"max(CASE WHEN enters THEN date END) {CUMULATIVE_WINDOW} AS start_date",
        )
        .groupBy("fund_symbol", "start_date")
        .agg(
            *exprs(
                "max(date) AS end_date",
                "max(rsi_zone) AS rsi_zone",
                "int(count(*)) AS bar_count",
                "if(max(rsi_zone) = 'overbought', max(rsi_14), min(rsi_14)) AS extreme_rsi",
                "any(is_newest) AS ongoing",
            )
        )
    )


def find_category_leaders(
    funds: DataFrame, metrics: DataFrame, top_n: int = LEADERS_PER_CATEGORY
) -> DataFrame:
    """Return the ``top_n`` funds per category by the Sharpe ratio of their latest row.

    Each task keeps only its local top N per category before the shuffle, so a large category does
    not cause skew.
    """
    metric_cols = ("sharpe_ratio", "returns_1y", "volatility_30d")
    latest_metrics = materialize(
        metrics.groupBy("fund_symbol")
        .agg(
            *exprs(
                "max(date) AS date",
                *(f"max_by({name}, date) AS {name}" for name in metric_cols),
            )
        )
        .filter("sharpe_ratio IS NOT NULL")
        .join(
            funds.selectExpr("symbol AS fund_symbol", "name", "category"), "fund_symbol"
        )
    )
    category_counts = latest_metrics.groupBy(*exprs("category AS counted")).agg(
        *exprs("count(*) AS ranked_funds")
    )
    sharpe_window = over(["category"], ["sharpe_ratio DESC", "fund_symbol"])
    return (
        latest_metrics.selectExpr("*", f"row_number() {sharpe_window} AS position")
        .filter(f"position <= {int(top_n)}")
        .join(category_counts, exprs("category <=> counted"))
        .selectExpr(
            "fund_symbol",
            "category",
            "position",
            "name",
            "date",
            *metric_cols,
            "ranked_funds",
        )
    )
