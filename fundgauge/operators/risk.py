"""Risk and relative performance metrics for funds, categories and each run's buy list."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, product

from fundgauge.functions.numbers import snap_to_zero, finite_or_null, safe_divide
from fundgauge.functions.sql import exprs, over
from fundgauge.operators.indicators import BARS_PER_YEAR, with_daily_changes
from fundgauge.operators.ordered import with_position
from fundgauge.operators.ratings import IS_BUY
from fundgauge.operators.series import FULL_HISTORY_WINDOW, CUMULATIVE_WINDOW
from fundgauge.schemas import MEASURE

# One scenario in twenty lies in the tail of a 95% value at risk.
SCENARIOS_PER_TAIL_EVENT = 20


def compute_max_drawdowns(bars: DataFrame) -> DataFrame:
    """Compute each fund's maximum drawdown over the bars with a positive close.

    Ties resolve to the earliest trough and the latest peak before it. A fund with no drawdown has
    a ``max_drawdown`` of 0 and null dates.
    """
    detail_exprs = {
        "peak_date": "worst.peak.date",
        "peak_close": "worst.peak.close",
        "trough_date": "worst.date",
        "trough_close": "worst.close",
        "recovery_date": "if(date > worst.date AND close >= worst.peak.close, date, NULL)",
    }
    drawdown_struct = "struct(close / peak.close - 1 AS drawdown, date, close, peak)"
    return (
        bars.filter("close > 0")
        .selectExpr("*", f"max(struct(close, date)) {CUMULATIVE_WINDOW} AS peak")
        .selectExpr("*", f"min({drawdown_struct}) {FULL_HISTORY_WINDOW} AS worst")
        .groupBy("fund_symbol")
        .agg(
            *exprs(
                "min(worst.drawdown) AS max_drawdown",
                *(
                    f"min({expr}) FILTER (WHERE worst.drawdown < 0) AS {name}"
                    for name, expr in detail_exprs.items()
                ),
            )
        )
    )


def compute_benchmark_sensitivity(bars: DataFrame, benchmark: str) -> DataFrame:
    """Compute each fund's beta, correlation and annualized tracking error against ``benchmark``.

    Uses only dates on which both funds have a daily return. The metrics are null if there are
    fewer than two such dates.
    """
    returns = with_daily_changes(bars).select("fund_symbol", "date", "daily_return")
    # Safe to broadcast: the benchmark fund has at most one row per date.
    benchmark_returns = returns.filter(col("fund_symbol") == benchmark).toDF(
        "benchmark", "date", "other"
    )
    paired = returns.join(broadcast(benchmark_returns), "date", "left").selectExpr(
        "fund_symbol",
        "nvl2(other, daily_return, NULL) AS own",
        "nvl2(daily_return, other, NULL) AS market",
    )

    def is_constant(series: str) -> str:
        return f"(count(own) > 1 AND min({series}) = max({series}))"

    stddev_inputs = {
        "own_spread": "own",
        "market_spread": "market",
        "gap_spread": "own - market",
    }
    either_constant = f"{is_constant('own')} OR {is_constant('market')}"
    moments = paired.groupBy("fund_symbol").agg(
        *exprs(
            "int(count(own)) AS shared_days",
            "every(own = market) AS identical",
            f"if({either_constant}, 0D, covar_samp(own, market)) AS covariance",
            *(
                f"if({is_constant(series)}, 0D, {finite_or_null(f'stddev_samp({series})')}) AS {name}"
                for name, series in stddev_inputs.items()
            ),
        )
    )
    return moments.selectExpr(
        "*",
        f"{safe_divide('covariance', 'market_spread * market_spread')} AS slope",
        f"{safe_divide('covariance', 'own_spread * market_spread')} AS pearson",
    ).selectExpr(
        "fund_symbol",
        "shared_days",
        f"if(identical, signum(slope), {snap_to_zero('slope')}) AS beta",
        f"if(identical OR abs(pearson) > 1, signum(pearson), {snap_to_zero('pearson')}) AS correlation",
        f"{snap_to_zero(finite_or_null(f'gap_spread * {math.sqrt(BARS_PER_YEAR)}D'))} AS tracking_error",
    )


def compute_category_performance(bars: DataFrame, funds: DataFrame) -> DataFrame:
    """Compute the exact median daily return and its cumulative growth per category and date.

    Returns are ranked across evenly sized partitions, so no group has to fit in a single task.
    A null category forms its own group, and growth stays null once it overflows.
    """
    returns = (
        with_daily_changes(bars)
        .filter("daily_return IS NOT NULL")
        .join(
            funds.selectExpr("symbol AS fund_symbol", "struct(category) AS peers"),
            "fund_symbol",
        )
        .select("peers", "date", "daily_return", "fund_symbol")
    )
    is_median_row = "abs(2 * position + 1 - group_rows) <= 1"
    daily_stats = (
        with_position(returns, ["peers", "date"], ["daily_return", "fund_symbol"])
        .groupBy("peers.category", "date")
        .agg(
            *exprs(
                "count(*) AS fund_count",
                "count_if(daily_return > 0) AS rising_funds",
                "count_if(daily_return < 0) AS falling_funds",
                f"avg(daily_return) FILTER (WHERE {is_median_row}) AS median",
            )
        )
        .selectExpr("* EXCEPT (median)", f"{snap_to_zero('median')} AS median_return")
    )
    cumulative_window = Window.partitionBy("category").orderBy("date")
    compounded = daily_stats.withColumn(
        "growth", product(col("median_return") + 1).over(cumulative_window)
    )
    return compounded.withColumn("growth", F.expr(f"{finite_or_null('growth')} + 0D"))


def compute_buy_list_risk(ratings: DataFrame, metrics: DataFrame) -> DataFrame:
    """Compute the historical 95% value at risk and expected shortfall of each run's buy list.

    A scenario is the mean weekly return of the buy-rated funds on one date up to the run date.
    Metric rows are exploded by run and partially aggregated in the same task, so only sums by run
    and date are shuffled.
    """
    buys = ratings.filter(IS_BUY)
    runs_by_fund = buys.groupBy("fund_symbol").agg(
        *exprs("collect_list(week_start) AS runs")
    )
    scale_factor = 10**MEASURE.scale
    run_key = ["week_start"]
    tail_losses = (
        metrics.filter("returns_1w IS NOT NULL")
        .selectExpr(
            "fund_symbol", "date", f"bigint(returns_1w * {scale_factor}) AS units"
        )
        .join(runs_by_fund, "fund_symbol")
        .selectExpr("explode(runs) AS week_start", "date", "units")
        .filter("date <= week_start")
        .groupBy("week_start", "date")
        .agg(*exprs(f"-sum(units) / count(*) / {scale_factor} AS loss"))
        .selectExpr(
            "*",
            f"row_number() {over(run_key, ['loss DESC'])} AS severity",
            f"int(count(*) {over(run_key)}) AS scenarios",
        )
        .filter(f"severity <= ceil(scenarios / {SCENARIOS_PER_TAIL_EVENT})")
        .groupBy("week_start", "scenarios")
        .agg(
            *exprs(
                "min(loss) AS least_loss", "greatest(avg(loss), min(loss)) AS mean_loss"
            )
        )
    )
    buy_counts = buys.groupBy("week_start").agg(*exprs("count(*) AS buy_funds"))
    return buy_counts.join(tail_losses, "week_start", "left").selectExpr(
        *buy_counts.columns,
        "coalesce(scenarios, 0) AS scenarios",
        f"{snap_to_zero('least_loss')} AS value_at_risk",
        f"{snap_to_zero('mean_loss')} AS expected_shortfall",
    )
