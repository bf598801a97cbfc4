"""Technical indicators for settled bars. Window lengths are in bars, not calendar days.

Returns, volatility and the Sharpe ratio use forward-filled closes. Moving averages and the RSI
use unfilled closes.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal, get_args

from pyspark.sql import DataFrame

from fundgauge.functions.numbers import (
    finite_or_null,
    positive_part,
    safe_divide,
    relative_change,
)
from fundgauge.functions.sql import CUMULATIVE_FRAME, over
from fundgauge.operators.rolling import (
    mean_of,
    scatter_of,
    sum_of,
    with_decayed_sums,
    with_trailing,
)
from fundgauge.operators.series import (
    FULL_HISTORY_WINDOW,
    DATE_WINDOW,
    CUMULATIVE_WINDOW,
    forward_fill_sql,
)
from fundgauge.operators.skew import get_latest_per_key
from fundgauge.schemas import BAR_KEY, INDICATORS

IndicatorKind = Literal["period_return", "volatility", "sharpe", "rsi", "sma"]

BARS_PER_YEAR = 252
SWEEP_LENGTHS = (14, 50, 200)


@dataclass(frozen=True)
class Indicator:
    """An indicator type and its trailing window length in ``bars``."""

    kind: IndicatorKind
    bars: int

    def __post_init__(self) -> None:
        if self.kind not in get_args(IndicatorKind) or self.bars < 1:
            raise ValueError(
                f"{self} needs one of {get_args(IndicatorKind)} and at least one bar"
            )


# The ten stored indicators and their window lengths.
STANDARD_INDICATORS = {
    "returns_1w": Indicator("period_return", 5),
    "returns_1m": Indicator("period_return", 21),
    "returns_3m": Indicator("period_return", 63),
    "returns_6m": Indicator("period_return", 126),
    "returns_1y": Indicator("period_return", 252),
    "volatility_30d": Indicator("volatility", 30),
    "sharpe_ratio": Indicator("sharpe", 252),
    "rsi_14": Indicator("rsi", 14),
    "sma_50": Indicator("sma", 50),
    "sma_200": Indicator("sma", 200),
}

# Maximum number of preceding bars that a stored indicator can depend on.
LOOKBACK_BARS = max(indicator.bars for indicator in STANDARD_INDICATORS.values())


def with_daily_changes(bars: DataFrame, series: str = "fund_symbol") -> DataFrame:
    """Add ``bar_number, padded_close, daily_return, gain, loss``. A null change counts as 0."""
    date_window = over([series], ["date"])
    filled_df = bars.selectExpr(
        "*",
        f"row_number() {date_window} AS bar_number",
        f"last(close, true) {over([series], ['date'], CUMULATIVE_FRAME)} AS padded_close",
        f"close - lag(close) {date_window} AS change",
    )
    return filled_df.selectExpr(
        "*", f"lag(padded_close) {date_window} AS padded_before"
    ).selectExpr(
        *bars.columns,
        "bar_number",
        "padded_close",
        f"{relative_change('padded_close', 'padded_before')} AS daily_return",
        f"{positive_part('change')} AS gain",
        f"{positive_part('-change')} AS loss",
    )


def with_indicators(
    bars: DataFrame,
    indicators: Mapping[str, Indicator] = STANDARD_INDICATORS,
    *,
    series: str = "fund_symbol",
    start: str | None = None,
) -> DataFrame:
    """Add one column per indicator. ``bars`` must be unique per ``series`` and date.

    Incomplete windows, windows containing a null, division by zero and overflow yield null.
    ``start`` is a SQL date expression that is constant within a series: only bars on or after it
    are returned, and earlier bars are pruned to the lookback of the longest window. Requires one
    shuffle and one sort.
    """

    def get_window_lengths(*kinds: IndicatorKind) -> list[int]:
        return sorted({spec.bars for spec in indicators.values() if spec.kind in kinds})

    date_window = over([series], ["date"])
    df = with_daily_changes(bars, series)
    if start is not None:
        max_lookback = max(spec.bars for spec in indicators.values())
        df = df.selectExpr(
            "*", f"lead(date, {max_lookback}) {date_window} AS needed_until"
        )
        df = df.filter(f"needed_until IS NULL OR needed_until >= {start}")
    df = with_trailing(
        df,
        date_window,
        sums={
            "close": get_window_lengths("sma"),
            "gain": get_window_lengths("rsi"),
            "loss": get_window_lengths("rsi"),
        },
        moments={"daily_return": get_window_lengths("volatility", "sharpe")},
    )
    lag_exprs = [
        f"lag(padded_close, {n}) {date_window} AS padded_{n}"
        for n in get_window_lengths("period_return")
    ]
    df = df.selectExpr("*", *lag_exprs).selectExpr(
        *bars.columns,
        *(f"{_indicator_sql(spec)} AS {name}" for name, spec in indicators.items()),
    )
    return df if start is None else df.filter(f"date >= {start}")


def _indicator_sql(indicator: Indicator) -> str:
    n = indicator.bars
    annualization_factor = f"{math.sqrt(BARS_PER_YEAR)}D"
    stddev = f"sqrt({safe_divide(scatter_of('daily_return', n), str(n - 1))})"
    gains = sum_of("gain", n)
    losses = sum_of("loss", n)
    formulas = {
        "period_return": relative_change("padded_close", f"padded_{n}"),
        "volatility": f"{stddev} * {annualization_factor}",
        "sharpe": f"try_divide({mean_of('daily_return', n)}, {stddev}) * {annualization_factor}",
        "rsi": f"100 * try_divide({gains}, {finite_or_null(f'{gains} + {losses}')})",
        "sma": f"{finite_or_null(sum_of('close', n))} / {n}",
    }
    return formulas[indicator.kind]


def to_metric_rows(indicators: DataFrame) -> DataFrame:
    """Drop warm-up rows that have no weekly return and rename ``close`` to ``close_price``."""
    return indicators.filter("returns_1w IS NOT NULL").withColumnRenamed(
        "close", "close_price"
    )


def compute_metrics_per_response(fetched_bars: DataFrame) -> DataFrame:
    """Compute metrics for all feed responses, treating each response as a separate series.

    Duplicate dates within a response are deduplicated, keeping the last entry.
    """
    bars = fetched_bars.select("fetch_id", *BAR_KEY, "close", "volume", "position")
    bars = get_latest_per_key(
        bars.repartition("fetch_id"), ["fetch_id", "date"], ["position"]
    )
    return to_metric_rows(with_indicators(bars.drop("position"), series="fetch_id"))


def compute_latest_indicators(bars: DataFrame, funds: DataFrame) -> DataFrame:
    """Compute the ten indicators for each catalogued fund's latest bar with a weekly return."""
    bars_per_week = STANDARD_INDICATORS["returns_1w"].bars
    has_return = f"{relative_change('known', 'week_before')} IS NOT NULL"
    with_latest_date_df = (
        bars.selectExpr("*", f"{forward_fill_sql('close')} AS known")
        .selectExpr("*", f"lag(known, {bars_per_week}) {DATE_WINDOW} AS week_before")
        .selectExpr(
            *BAR_KEY,
            "close",
            f"max(CASE WHEN {has_return} THEN date END) {FULL_HISTORY_WINDOW} AS latest",
        )
    )
    return (
        with_indicators(with_latest_date_df, start="latest")
        .filter("date = latest")
        .join(funds.withColumnRenamed("symbol", "fund_symbol"), "fund_symbol")
        .selectExpr("fund_symbol", "name", "category", "date", "close", *INDICATORS)
    )


def sweep_window_lengths(
    bars: DataFrame, lengths: Sequence[int] = SWEEP_LENGTHS
) -> DataFrame:
    """Compute return, volatility, moving average and RSI, one row per bar and window length."""
    lengths = sorted(set(lengths))
    if not lengths:
        raise ValueError("A sweep needs at least one window length")
    kinds = ("period_return", "volatility", "sma", "rsi")
    wide_df = with_indicators(
        bars, {f"{k}_{n}": Indicator(k, n) for n in lengths for k in kinds}
    )
    stack_args = ", ".join(
        f"{n}, " + ", ".join(f"{kind}_{n}" for kind in kinds) for n in lengths
    )
    return wide_df.selectExpr(
        *BAR_KEY,
        f"stack({len(lengths)}, {stack_args}) AS (window_bars, {', '.join(kinds)})",
    )


def compute_smoothed_indicators(
    bars: DataFrame, ema_bars: Sequence[int] = (50, 200), rsi_bars: int = 14
) -> DataFrame:
    """Compute exponential moving averages and Wilder's RSI over bars with a non-null close.

    Each average is seeded with the simple mean of its first values and then updated with a fixed
    smoothing factor.
    """
    changes_df = with_daily_changes(bars.filter("close IS NOT NULL"))
    # Output column -> (input column, seed length, bar that completes the seed, smoothing factor).
    ema_specs = {f"ema_{n}": ("close", n, n, 2 / (n + 1)) for n in ema_bars} | {
        f"mean_{column}": (column, rsi_bars, rsi_bars + 1, 1 / rsi_bars)
        for column in ("gain", "loss")
    }
    weighted_input_exprs = [
        f"CASE WHEN bar_number > {seed_bar} THEN {alpha}D * {column}"
        f" WHEN bar_number = {seed_bar} THEN sum({column}) {CUMULATIVE_WINDOW} / {seed_length} ELSE 0D END AS {name}"
        for name, (column, seed_length, seed_bar, alpha) in ema_specs.items()
    ]
    smoothed_df = with_decayed_sums(
        changes_df.selectExpr(*BAR_KEY, "bar_number", *weighted_input_exprs),
        DATE_WINDOW,
        {name: 1 - alpha for name, (*_, alpha) in ema_specs.items()},
    )
    ema_exprs = [
        f"if(bar_number >= {n}, {finite_or_null(f'ema_{n}')}, NULL) AS ema_{n}"
        for n in ema_bars
    ]
    rsi_expr = f"100 * {safe_divide('mean_gain', 'mean_gain + mean_loss')} AS wilder_rsi_{rsi_bars}"
    return smoothed_df.selectExpr(*BAR_KEY, *ema_exprs, rsi_expr)
