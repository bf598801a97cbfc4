from itertools import combinations
from random import Random

import numpy as np
import pandas as pd
import pytest

from fundgauge.operators import kernels, lookalikes
from fundgauge.operators.bars import get_latest_bars
from fundgauge.operators.components import find_connected_components
from fundgauge.queries.workspace import AS_OF
from fundgauge.sources.inputs import read_inputs
from tests.builders import (
    BARS_SCHEMA,
    make_bars_df,
    bar_date,
    make_df,
    make_funds_df,
    collect_sorted_tuples,
)
from tests.compare import assert_same_rows, run_reference_sql


def test_small_block_size_finds_all_pairs(spark, awkward):
    raw_bars, funds = read_inputs(spark, awkward, "price_bars", "funds")
    config = lookalikes.SimilarityConfig(AS_OF, block_funds=3)
    pairs = lookalikes.correlated_fund_pairs(get_latest_bars(raw_bars), funds, config)
    assert_same_rows(pairs, run_reference_sql("correlated_fund_pairs", awkward))


def test_correlation_ignores_outliers_on_non_overlapping_days():
    noise = np.random.default_rng(1).normal(0, 0.01, (2, 10))
    returns = {
        "PLAIN": noise[0],
        "NEAR": noise[0] + 0.1 * noise[1],
        "OTHER": noise[1],
        "OVERFLOWING": [*noise[0], 1e300],
        "SHIFTED": [*noise[0], *[1e9] * 20],
        "FLAT": [*[0.1] * 10, *range(20)],
    }
    # Only the first ten days overlap; any later days are unique to each fund.
    tile = pd.DataFrame(returns.items(), columns=["symbol", "returns"]).assign(
        category="", block=0
    )
    tile["days"] = [
        [d + 100 * n * (d > 9) for d in range(len(r))] for n, r in tile.returns.items()
    ]
    actual = kernels.find_correlated_pairs(tile, (0, 0), min_days=10, threshold=0.95)
    correlated_pairs = combinations(sorted(returns.keys() - {"OTHER", "FLAT"}), 2)
    expected = {
        (a, b): np.corrcoef(returns[a][:10], returns[b][:10])[0, 1]
        for a, b in correlated_pairs
    }
    assert dict(
        actual.set_index(["symbol_a", "symbol_b"]).correlation
    ) == pytest.approx(expected)


def test_angle_bounds_hold_for_any_combination_of_missing_days():
    rng = np.random.default_rng(2)
    market = rng.standard_t(3, 16)
    fund_returns = [
        market + noise * rng.standard_t(2, 16) for noise in (0.05, 0.3, 1, 5)
    ]
    bounds = kernels.angle_bounds(
        pd.Series(fund_returns), pd.Series([market] * len(fund_returns))
    )
    for step, num_missing in enumerate(kernels.GAP_STEPS[:3]):
        for returns, low, high in zip(fund_returns, bounds.low, bounds.high):
            day_subsets = map(list, combinations(range(16), 16 - num_missing))
            angles = np.arccos(
                [
                    abs(np.corrcoef(returns[days], market[days])[0, 1])
                    for days in day_subsets
                ]
            )
            assert (
                low[step] - 1e-6 <= angles.min() and angles.max() <= high[step] + 1e-6
            )


def test_tile_pruning_keeps_all_pairs_of_funds_with_different_holidays(spark):
    rng, rows = np.random.default_rng(3), []
    market = rng.normal(0, 0.01, 250)
    for n in range(120):
        style_factor = np.random.default_rng(100 + n // 3).normal(
            0, 0.03 * (n // 30 % 2), 250
        )
        closes = np.cumprod(1 + market + style_factor + rng.normal(0, 0.002, 250))
        holidays = rng.choice(250, n % 4)
        rows += [
            (f"F{n:03}", bar_date(d + 1), closes[d], 1)
            for d in range(250)
            if d not in holidays
        ]
    bars_pdf = pd.DataFrame(rows, columns=BARS_SCHEMA.names)
    bars_pdf["change"] = bars_pdf.groupby("fund_symbol").close.pct_change()
    corr_matrix = bars_pdf.pivot(
        index="date", columns="fund_symbol", values="change"
    ).corr()
    expected = [
        (a, b)
        for a, b in combinations(corr_matrix.index, 2)
        if corr_matrix[a][b] >= 0.95
    ]

    config = lookalikes.SimilarityConfig(bar_date(250), block_funds=10)
    inputs = (
        make_df(spark, BARS_SCHEMA, rows),
        make_funds_df(spark, *corr_matrix.index),
        config,
    )
    assert (
        collect_sorted_tuples(
            lookalikes.correlated_fund_pairs(*inputs), "symbol_a", "symbol_b"
        )
        == expected
    )
    assert (
        lookalikes.find_candidate_tiles(
            lookalikes.build_blocked_series(*inputs), config
        ).count()
        == 12 * 6
    )


def test_correlated_funds_are_grouped_transitively(spark):
    # Each fund's returns are phase-shifted 15 degrees from the previous fund's,
    # so only adjacent funds reach a correlation of 0.95.
    symbols = list("GCEAFBD")
    angles = np.arange(200) * 2 * np.pi / 20
    closes = {
        symbol: np.cumprod(
            [1, *(1 + 0.01 * np.sin(angles + np.radians(15 * n)))]
        ).tolist()
        for n, symbol in enumerate(symbols)
    }
    groups = lookalikes.group_correlated_funds(
        make_bars_df(spark, **closes),
        make_funds_df(spark, *symbols, "UNPRICED"),
        lookalikes.SimilarityConfig(bar_date(201), block_funds=2),
    )
    expected = [
        (symbol, "A", 7, 1 if symbol in "GD" else 2) for symbol in sorted(symbols)
    ]
    assert collect_sorted_tuples(groups) == [*expected, ("UNPRICED", "UNPRICED", 1, 0)]


def test_connected_components_of_path_star_and_cycle_graphs(spark):
    path_nodes = Random(2).sample(range(60), 60)
    edges = [*zip(path_nodes, path_nodes[1:]), *((199, n) for n in range(100, 199))]
    edges += [(201, 202), (202, 200), (200, 201), (202, 201), (300, 300)]
    expected = [
        (n, n // 100 * 100) for n in (*range(1, 60), *range(101, 200), 201, 202)
    ]
    assert (
        collect_sorted_tuples(
            find_connected_components(make_df(spark, "a int, b int", edges))
        )
        == expected
    )
    local_components = kernels.find_local_components(
        pd.DataFrame(edges, columns=["symbol_a", "symbol_b"])
    )
    assert [
        (s, root)
        for s, root in zip(local_components.symbol, local_components.root)
        if s != root
    ] == expected
