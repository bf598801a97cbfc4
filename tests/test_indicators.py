import statistics
from math import sqrt
from random import Random

import pytest

from fundgauge.operators.indicators import (
    Indicator,
    compute_smoothed_indicators,
    sweep_window_lengths,
    with_indicators,
)
from fundgauge.schemas import INDICATORS
from tests.builders import make_bars_df, collect_column, bar_date, collect_sorted_tuples

RAMP = [99.0 + n for n in range(1, 301)]
PRICE_SERIES = {
    "RAMP": RAMP,
    "DOWN": [401.0 - n for n in range(1, 301)],
    "FLAT": [100.0] * 300,
    "ZIG": [100.0, 102.0] * 150,
    "GAP": [*RAMP[:59], None, *RAMP[60:]],
    "ZERO": [*RAMP[:9], 0.0, *RAMP[10:]],
    "DOUBLING": [2.0**n for n in range(300)],
    "HUGE": [1e-300, 1e308, -1e308] * 100,
}
CHECKED_INDICATORS = ("returns_1w", *INDICATORS[INDICATORS.index("returns_1y") :])


def generate_random_walk(count, seed=1):
    rng, closes = Random(seed), [50.0]
    while len(closes) < count:
        closes.append(closes[-1] * (1 + rng.gauss(0, 0.01)))
    return closes


@pytest.fixture(scope="module")
def computed(spark):
    return {
        (r.fund_symbol, r.date): r
        for r in with_indicators(make_bars_df(spark, **PRICE_SERIES)).collect()
    }


@pytest.mark.parametrize(
    ("symbol", "bar", "expected"),
    [
        ("RAMP", 253, (0.0144, 2.52, 0.0012, 42.3457, 100, 327.5, 252.5)),
        ("DOWN", 253, (-0.0327, -0.63, 0.0053, -54.4168, 0, 172.5, 247.5)),
        ("FLAT", 253, (0, 0, 0, None, None, 100, 100)),
        ("ZIG", 14, (0.02, None, None, None, 53.8462, None, None)),
        ("ZIG", 15, (-0.0196, None, None, None, 50, None, None)),
        ("ZIG", 253, (-0.0196, 0, 0.3198, 0.1569, 50, 101, 101)),
        ("GAP", 60, (0.026, None, 0.0214, None, 100, None, None)),
        ("GAP", 109, (0.0246, None, 0.0038, None, 100, None, None)),
        ("GAP", 110, (0.0245, None, 0.0037, None, 100, 184.5, None)),
        ("GAP", 260, (0.0141, 2.3551, 0.0012, 41.9437, 100, 334.5, 259.5)),
        ("ZERO", 10, (-1, None, None, None, None, None, None)),
        ("ZERO", 15, (None, None, None, None, 53.0435, None, None)),
        ("ZERO", 41, (0.037, None, 0.0091, None, 100, None, None)),
    ],
)
def test_known_values(computed, symbol, bar, expected):
    row = computed[symbol, bar_date(bar)]
    assert tuple(row[name] for name in CHECKED_INDICATORS) == pytest.approx(
        expected, abs=5e-5
    )


def test_indicators_are_null_until_window_is_full(computed):
    first_non_null_bars = [
        next(
            n for n in range(1, 301) if computed["RAMP", bar_date(n)][name] is not None
        )
        for name in INDICATORS
    ]
    assert first_non_null_bars == [6, 22, 64, 127, 253, 31, 253, 14, 50, 200]


def test_constant_returns_have_exactly_zero_volatility(computed):
    row = computed["DOUBLING", bar_date(300)]
    assert (row.volatility_30d, row.sharpe_ratio) == (0, None)


def test_overflow_returns_null(computed):
    row = computed["HUGE", bar_date(300)]
    assert (row.returns_1w, row.volatility_30d, row.sharpe_ratio, row.rsi_14) == (
        None,
    ) * 4


def test_window_sweep_matches_direct_computation(spark):
    closes = generate_random_walk(400)
    closes[3] = 1e-9
    window_lengths = [1, 2, 7, 8, 49, 97, 344]
    sweep_df = sweep_window_lengths(make_bars_df(spark, A=closes), window_lengths)
    for row in sweep_df.filter(f"date > '{bar_date(390)}'").collect():
        end = (row.date - bar_date(0)).days
        n = row.window_bars
        close_pairs = list(zip(closes[end - n - 1 : end], closes[end - n : end]))
        volatility = (
            statistics.stdev(b / a - 1 for a, b in close_pairs) * sqrt(252)
            if n > 1
            else None
        )
        rsi = (
            100
            * sum(max(b - a, 0) for a, b in close_pairs)
            / sum(abs(b - a) for a, b in close_pairs)
        )
        mean = statistics.mean(closes[end - n : end])
        expected = (closes[end - 1] / close_pairs[0][0] - 1, volatility, mean, rsi)
        assert list(row[3:]) == [
            value and pytest.approx(value, rel=1e-12) for value in expected
        ]


def test_results_are_independent_of_row_order_other_funds_and_later_bars(spark):
    closes = generate_random_walk(320)
    single_fund_df = with_indicators(make_bars_df(spark, A=closes[:280]))
    multi_fund_df = with_indicators(
        make_bars_df(spark, B=generate_random_walk(320, 2), A=closes).repartition(5)
    )
    assert collect_sorted_tuples(
        multi_fund_df.filter(f"fund_symbol = 'A' AND date <= '{bar_date(280)}'")
    ) == collect_sorted_tuples(single_fund_df)


def test_computing_from_start_date_matches_full_history(spark):
    closes = generate_random_walk(600)
    closes[200:330] = [None] * 130
    bars = make_bars_df(spark, A=closes)
    start = f"DATE '{bar_date(560)}'"
    expected_df = with_indicators(bars).filter(f"date >= {start}")
    assert collect_sorted_tuples(
        with_indicators(bars, start=start)
    ) == collect_sorted_tuples(expected_df)


def test_smoothed_indicators_use_full_history(spark):
    closes = [*generate_random_walk(100), *[50.0] * 3000]
    ema = statistics.mean(closes[:200])
    gain = 0
    loss = 0
    for n, (prev_close, close) in enumerate(zip(closes, closes[1:]), 2):
        decay = 1 if n <= 15 else 13 / 14
        gain = gain * decay + max(close - prev_close, 0) / 14
        loss = loss * decay + max(prev_close - close, 0) / 14
        ema += 2 / 201 * (close - ema) if n > 200 else 0
    smoothed_df = compute_smoothed_indicators(make_bars_df(spark, A=closes)).filter(
        f"date = '{bar_date(3100)}'"
    )
    assert collect_column(smoothed_df, "ema_200") == pytest.approx([ema], rel=1e-12)
    rsi = 100 * gain / (gain + loss)
    assert collect_column(smoothed_df, "wilder_rsi_14") == pytest.approx(
        [rsi], rel=1e-9
    )


@pytest.mark.parametrize(("kind", "bars"), [("sma", 0), ("median", 5)])
def test_invalid_indicator_raises(kind, bars):
    with pytest.raises(ValueError):
        Indicator(kind, bars)
