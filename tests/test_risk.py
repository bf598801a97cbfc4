import pytest

from fundgauge.operators import risk
from tests.builders import (
    make_bars_df,
    collect_column,
    bar_date,
    make_funds_df,
    collect_sorted_tuples,
)


def test_max_drawdown_breaks_ties_by_earliest_trough_and_latest_peak(spark):
    bars = make_bars_df(
        spark, A=[8, 8, 4, 0, None, 8, 4], RISING=[1, 1, 2], SUNK=[2, 1], NONE=[0, -1]
    )
    assert collect_sorted_tuples(risk.compute_max_drawdowns(bars)) == [
        ("A", -0.5, bar_date(2), 8, bar_date(3), 4, bar_date(6)),
        ("RISING", 0, None, None, None, None, None),
        ("SUNK", -0.5, bar_date(1), 2, bar_date(2), 1, None),
    ]


def test_benchmark_sensitivity_with_leveraged_constant_too_few_and_overflowing_returns(
    spark,
):
    closes = {
        "O'MARKET": [100, 110, 99, 99],
        "GEARED": [100, 120, 96, 96],
        "FLAT": [1, 2, 4, 8],
    }
    bars = make_bars_df(
        spark, SHORT=[1, 2], WILD=[1e-100, 1e100, 1e-100, 1e100], **closes
    )
    actual = {
        symbol: stats
        for symbol, *stats in collect_sorted_tuples(
            risk.compute_benchmark_sensitivity(bars, "O'MARKET")
        )
    }
    assert actual["O'MARKET"] == [3, 1, 1, 0]
    assert actual["GEARED"] == pytest.approx([3, 2, 1, 0.1 * 252**0.5])
    assert actual["FLAT"][:3] == [3, 0, None]
    assert (actual["SHORT"], actual["WILD"][2:]) == (
        [1, None, None, None],
        [None, None],
    )
    assert set(
        collect_sorted_tuples(risk.compute_benchmark_sensitivity(bars, "FLAT"), "beta")
    ) == {(None,)}
    missing_benchmark_df = risk.compute_benchmark_sensitivity(bars, "ABSENT").drop(
        "fund_symbol"
    )
    assert set(collect_sorted_tuples(missing_benchmark_df)) == {(0, None, None, None)}


@pytest.mark.parametrize(
    ("closes", "growth"),
    [([2, 1, 0, 1, 3], [0.5, 0, 0]), ([1e-200, 1, 1e200, 0], [1e200, None, None])],
)
def test_growth_stays_zero_after_total_loss_and_null_after_overflow(
    spark, closes, growth
):
    performance_df = risk.compute_category_performance(
        make_bars_df(spark, A=closes), make_funds_df(spark, "A", category=None)
    )
    assert collect_column(performance_df, "growth", "date") == growth
