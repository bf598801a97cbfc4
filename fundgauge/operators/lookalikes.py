"""Find funds in the same category with highly correlated daily returns.

Results must be exact, and each pair is compared on its own shared dates, which rules out
locality-sensitive hashing. Instead, each category is split into bounded-size blocks, and each tile
(a pair of blocks) is one matrix product in one task. Only qualifying pairs are emitted as rows.

Correlated funds have nearly the same angle to their category's market series. Funds are blocked by
that angle, and a tile is pruned if its blocks' angle ranges are too far apart, regardless of which
dates a pair does not share.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

import pandas as pd
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import expr, pandas_udf

from fundgauge.functions.dates import in_period
from fundgauge.functions.sql import exprs
from fundgauge.operators.components import find_connected_components
from fundgauge.operators.indicators import with_daily_changes
from fundgauge.operators.kernels import (
    GAP_STEPS,
    angle_bounds,
    find_correlated_pairs,
    find_local_components,
)
from fundgauge.operators.ordered import with_position
from fundgauge.operators.skew import skew_aware_join
from fundgauge.session import materialize

# Returns are clipped to this magnitude in the market series so that outliers cannot dominate it.
MARKET_CLIP = 0.05
# Tolerance in radians for rounding error in the angle bounds.
ANGLE_MARGIN = 1e-4


@dataclass(frozen=True)
class SimilarityConfig:
    """Criteria for treating two funds as correlated. ``block_funds`` only affects task size."""

    as_of: date
    period: str = "1y"
    min_shared_days: int = 126
    min_correlation: float = 0.95
    block_funds: int = 1_000


def correlated_fund_pairs(
    bars: DataFrame, funds: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return same-category fund pairs that meet the correlation threshold on their shared dates."""
    return _build_tiles(bars, funds, config).applyInPandas(
        _make_pair_finder(config),
        "symbol_a string, symbol_b string, category string, shared_days int, correlation double",
    )


def group_correlated_funds(
    bars: DataFrame, funds: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Assign each fund to its connected component in the graph of correlated pairs.

    Each tile reduces its pairs to one row per fund, so the full edge list is never materialized,
    even for a very large group of identical funds.
    """
    find_pairs = _make_pair_finder(config)
    local_components_df = materialize(
        _build_tiles(bars, funds, config).applyInPandas(
            lambda key, tile: find_local_components(find_pairs(key, tile)),
            "symbol string, root string, links long",
        )
    )
    roots_df = find_connected_components(local_components_df.select("symbol", "root"))
    degrees_df = local_components_df.groupBy("symbol").agg(
        *exprs("sum(links) AS links")
    )
    group_sizes_df = roots_df.groupBy(*exprs("root AS group_symbol")).agg(
        *exprs("count(*) + 1 AS size")
    )
    members_df = (
        funds.join(roots_df.withColumnRenamed("node", "symbol"), "symbol", "left")
        .join(degrees_df, "symbol", "left")
        .selectExpr("symbol", "coalesce(root, symbol) AS group_symbol", "links")
    )
    return skew_aware_join(
        members_df, group_sizes_df, ["group_symbol"], "left"
    ).selectExpr(
        "symbol",
        "group_symbol",
        "coalesce(size, 1) AS group_funds",
        "coalesce(links, 0) AS direct_links",
    )


def _make_pair_finder(
    config: SimilarityConfig,
) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    min_days = config.min_shared_days
    threshold = config.min_correlation
    return lambda key, tile: find_correlated_pairs(tile, key[1:], min_days, threshold)


def _build_tiles(
    bars: DataFrame, funds: DataFrame, config: SimilarityConfig
) -> GroupedData:
    """Replicate each fund's returns to every candidate tile of its block, grouped by tile."""
    series_df = build_blocked_series(bars, funds, config)
    return (
        series_df.drop("angles", "gap_step")
        .join(find_candidate_tiles(series_df, config), ["category", "block"])
        .selectExpr(
            "*", "least(block, partner) AS low", "greatest(block, partner) AS high"
        )
        .groupBy("category", "low", "high")
    )


def build_blocked_series(
    bars: DataFrame, funds: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Build each fund's return series with its ``angles`` bounds, ``gap_step`` and ``block``."""
    series_df = materialize(
        with_daily_changes(bars)
        .where(
            f"daily_return IS NOT NULL AND {in_period('date', config.as_of, config.period)}"
        )
        .groupBy(*exprs("fund_symbol AS symbol"))
        .agg(
            *exprs(
                "collect_list(struct(unix_date(date) AS day, daily_return)) AS entries"
            )
        )
        .where(f"size(entries) >= {config.min_shared_days}")
        .selectExpr("symbol", "entries.day AS days", "entries.daily_return AS returns")
        .join(
            funds.where("category IS NOT NULL").select("symbol", "category"), "symbol"
        )
    )
    market_df = materialize(
        series_df.selectExpr(
            "category", "inline(arrays_zip(days, returns)) AS (day, value)"
        )
        .groupBy("category", "day")
        .agg(
            *exprs(
                f"avg(greatest(-{MARKET_CLIP}, least({MARKET_CLIP}, value))) AS value"
            )
        )
        .groupBy("category")
        .agg(*exprs("map_from_entries(collect_list(struct(day, value))) AS market"))
    )
    angle_bounds_udf = pandas_udf(angle_bounds, "low array<double>, high array<double>")
    gap_steps_expr = f"array({', '.join(map(str, GAP_STEPS))})"
    angles_df = materialize(
        skew_aware_join(series_df, market_df, ["category"]).select(
            *series_df.columns,
            angle_bounds_udf(
                "returns", expr("transform(days, day -> market[day])")
            ).alias("angles"),
            expr(
                f"size(filter({gap_steps_expr}, step -> step < size(market) - size(days))) AS gap_step"
            ),
        )
    )
    sparse_expr = f"gap_step = {len(GAP_STEPS)} AS sparse"
    with_sort_keys_df = angles_df.selectExpr("*", sparse_expr, "angles.low[0] AS angle")
    return with_position(
        with_sort_keys_df, ["category"], ["sparse", "angle", "symbol"]
    ).selectExpr(*angles_df.columns, f"int(position DIV {config.block_funds}) AS block")


def find_candidate_tiles(series_df: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return ``category, block, partner`` for tiles that may contain a match, in both orders."""

    def aggregate_bounds_sql(agg_func: str, bound: str) -> str:
        agg_exprs = (
            f"{agg_func}(angles.{bound}[{step}])" for step in range(len(GAP_STEPS) + 1)
        )
        return f"array({', '.join(agg_exprs)}) AS {bound}"

    bounds_expr = f"struct(max(gap_step) AS step, {aggregate_bounds_sql('min', 'low')}, {aggregate_bounds_sql('max', 'high')})"
    blocks_df = series_df.groupBy("category", "block").agg(
        *exprs(f"{bounds_expr} AS a")
    )
    min_angle_distance = (
        "greatest(a.low[b.step] - b.high[a.step], b.low[a.step] - a.high[b.step])"
    )
    return (
        blocks_df.join(blocks_df.toDF("category", "partner", "b"), "category")
        .where(
            f"{min_angle_distance} <= {math.acos(config.min_correlation) + ANGLE_MARGIN}"
        )
        .select("category", "block", "partner")
    )
