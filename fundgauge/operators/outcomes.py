"""Evaluate past ratings: realized returns, accuracy, calibration and backtests."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, product

from fundgauge.functions.numbers import safe_divide, relative_change
from fundgauge.functions.ratings import HORIZON_BARS, classify_return
from fundgauge.functions.sql import CUMULATIVE_FRAME, exprs, over
from fundgauge.operators.ratings import IS_BUY, IS_SELL, densify_class_matrix
from fundgauge.operators.series import DATE_WINDOW, as_of_join
from fundgauge.schemas import BAR_KEY, RATING_KEY

# Maximum age in days of the bar used as a rating's entry price.
MAX_ENTRY_AGE_DAYS = 7
IS_TRADABLE = "close > 0"


def compute_rating_outcomes(ratings: DataFrame, bars: DataFrame) -> DataFrame:
    """Compute each settled rating's realized return over the five bars after its entry bar.

    Only bars with a positive close are used. Columns that depend on a missing bar are null.
    """
    trades_df = (
        bars.filter(IS_TRADABLE)
        .selectExpr(
            "*",
            f"lead(date, {HORIZON_BARS}) {DATE_WINDOW} AS exit_date",
            f"lead(close, {HORIZON_BARS}) {DATE_WINDOW} AS exit_close",
        )
        .selectExpr(
            *BAR_KEY,
            f"""struct(date AS entry_date, exit_date,
                       {relative_change("exit_close", "close")} AS realized_return) AS trade""",
        )
    )
    predictions_df = ratings.selectExpr(*RATING_KEY, "rated_class", "confidence")
    has_recent_entry = f"datediff(week_start, trade.entry_date) <= {MAX_ENTRY_AGE_DAYS}"
    return (
        as_of_join(predictions_df, trades_df, on="week_start")
        .selectExpr(
            *predictions_df.columns,
            f"CASE WHEN {has_recent_entry} THEN trade END AS trade",
        )
        .selectExpr(
            *predictions_df.columns,
            "trade.*",
            f"{classify_return('trade.realized_return')} AS realized_class",
        )
    )


def filter_closed_outcomes(outcomes: DataFrame) -> DataFrame:
    """Return the outcomes with a non-null realized return."""
    return outcomes.filter("realized_return IS NOT NULL")


def compute_confusion_matrix(outcomes: DataFrame) -> DataFrame:
    """Count ratings by rated and realized class. The diagonal shares are precision and recall."""
    counts_df = (
        filter_closed_outcomes(outcomes)
        .groupBy("rated_class", "realized_class")
        .agg(*exprs("count(*) AS ratings"))
    )
    share_exprs = [
        f"{safe_divide('ratings', f'sum(ratings) {over([axis + "_class"])}')} AS share_of_{axis}"
        for axis in ("rated", "realized")
    ]
    return densify_class_matrix(counts_df, "rated_class", "realized_class").selectExpr(
        "*", *share_exprs
    )


def compute_confidence_calibration(outcomes: DataFrame) -> DataFrame:
    """Compute the hit rate per rated class and confidence bin of width 0.1."""
    predictions_df = (
        filter_closed_outcomes(outcomes)
        .filter("confidence BETWEEN 0 AND 1")
        .selectExpr(
            "rated_class",
            "int(least(floor(confidence * 10), 9)) AS confidence_band",
            "double(confidence) AS claimed",
            "int(realized_class = rated_class) AS hit",
        )
    )
    return predictions_df.groupBy("rated_class", "confidence_band").agg(
        *exprs(
            "count(*) AS ratings",
            "sum(hit) AS hits",
            "avg(hit) AS hit_rate",
            "avg(claimed) AS mean_confidence",
            "avg(pow(claimed - hit, 2)) AS squared_error",
        )
    )


def run_backtest(outcomes: DataFrame) -> DataFrame:
    """Compare the return and cumulative growth of buy-rated and all rated funds per run date."""
    weekly_df = (
        filter_closed_outcomes(outcomes)
        .groupBy("week_start")
        .agg(
            *exprs(
                "count(*) AS rated_funds",
                f"count_if({IS_BUY}) AS buy_funds",
                f"count_if({IS_SELL}) AS sell_funds",
                "avg(realized_return) AS all_return",
                f"avg(realized_return) FILTER (WHERE {IS_BUY}) AS buy_return",
                f"avg(realized_return) FILTER (WHERE {IS_SELL}) AS sell_return",
            )
        )
    )
    # Unpartitioned windows are safe here because only one row per run date remains.
    running_window = Window.orderBy("week_start").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    growth_cols = {
        f"{portfolio}_growth": product(
            expr(f"1 + coalesce({portfolio}_return, 0)")
        ).over(running_window)
        for portfolio in ("buy", "all")
    }
    peak_expr = (
        f"greatest(max(buy_growth) OVER (ORDER BY week_start {CUMULATIVE_FRAME}), 1D)"
    )
    return weekly_df.withColumns(growth_cols).selectExpr(
        "*", f"buy_growth / {peak_expr} - 1 AS buy_drawdown"
    )


def simulate_trades(ratings: DataFrame, bars: DataFrame) -> DataFrame:
    """Simulate trades that open on a buy rating and close on the next sell rating.

    A rating is executed at its entry bar, or ignored if it has none. Open trades are valued at the
    fund's latest bar. Ratings and bars are unioned and sorted once, with bars first within a date,
    which avoids joining each trade to its fund's full price history.
    """
    prices_df = bars.filter(IS_TRADABLE).selectExpr(
        *BAR_KEY, "struct(date, close) AS bar"
    )
    signals_df = ratings.filter(f"{IS_BUY} OR {IS_SELL}").selectExpr(
        "fund_symbol", "week_start AS date", f"{IS_BUY} AS buys"
    )
    running_window, preceding_window = (
        over(["fund_symbol"], ["date", "buys NULLS FIRST"], frame)
        for frame in (
            CUMULATIVE_FRAME,
            "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING",
        )
    )
    return (
        prices_df.unionByName(signals_df, allowMissingColumns=True)
        .selectExpr(*BAR_KEY, "buys", f"last(bar, true) {running_window} AS bar")
        .filter(f"datediff(date, bar.date) <= {MAX_ENTRY_AGE_DAYS}")
        .selectExpr("*", f"last(buys, true) {preceding_window} AS held")
        .filter("held OR buys")
        .selectExpr(
            "*", f"last(if(held, NULL, date), true) {running_window} AS opened_week"
        )
        .groupBy("fund_symbol", "opened_week")
        .agg(
            *exprs(
                "max(date) FILTER (WHERE NOT buys) AS closed_week",
                "min(bar).date AS buy_date",
                "max(bar).date AS end_date",
                "int(count_if(buys IS NULL)) AS bars_held",
                f"{relative_change('max(bar).close', 'min(bar).close')} AS trade_return",
                f"{relative_change('min(bar.close)', 'min(bar).close')} AS worst_return",
            )
        )
    )
