"""Risk parity weights: every fund on a buy list contributes equally to the portfolio's risk.

The fund-by-fund covariance matrix is never built. Let u be a fund's centred, unit-norm return
series, y its exposure (weight times deviation), and p the portfolio series, the sum of all y u.
With shrinkage s, the fund's risk contribution is y (s y + (1 - s) u . p). Setting that to 1 gives
y from p, which leaves one equation in p with one unknown per date, solved by Newton's method.

A run's funds are processed in blocks of bounded size. Each block first solves the equation as if
all blocks were identical to it, which is exact for a single-block run. Larger runs start from the
mean of the block solutions and take Newton steps whose terms Spark sums over all funds. Every task
emits a date-by-date matrix for each of its runs, so a run is kept in as few partitions as can hold
its funds, and spare cores process other runs.
"""

import math
import sys
from collections.abc import Callable, Container, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from fundgauge.functions.sql import exprs
from fundgauge.operators.ratings import IS_BUY
from fundgauge.operators.return_series import (
    FUNDS_PER_BLOCK,
    MATRIX_ROW_SCHEMA,
    MIN_RETURNS,
    rows_to_matrix,
    matrix_to_batch,
    collect_distinct_days,
    collect_series_sql,
    sum_matrices,
    normalize_series,
)
from fundgauge.session import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_ITERATIONS = 500
# Step size relative to the norm of the portfolio series. Below it, only rounding error remains.
CONVERGENCE_TOLERANCE = 1e-10
BLOCKS_PER_TASK = 16

Portfolios = dict[int, np.ndarray]


def compute_risk_parity_weights(
    ratings: DataFrame,
    metrics: DataFrame,
    shrinkage: float = 0.1,
    block: int = FUNDS_PER_BLOCK,
) -> DataFrame:
    """Return each run's buy-rated funds with their ``weight`` and its ``portfolio_deviation``.

    Risk is measured on a fund's weekly returns up to the run date. The covariance of two funds
    comes from their shared dates and is reduced by the fraction ``shrinkage``. A fund with fewer
    than 30 returns, or constant returns, gets zero weight; if all do, the deviation is null.
    """
    if not 0 < shrinkage <= 1:
        raise ValueError("The shrinkage must be above 0 and at most 1")
    positions = materialize(_build_positions(ratings.filter(IS_BUY), metrics, block))
    measurable = positions.filter("size(runs) > 0").drop("left_out")
    days = collect_distinct_days(measurable)
    solved, estimated = _solve_blockwise(measurable, days, shrinkage, block)
    solved |= _solve_damped_newton(
        estimated,
        lambda iterates: _compute_distributed_steps(
            measurable, days, iterates, shrinkage
        ),
    )

    raw_weights = materialize(
        _compute_unnormalized_weights(measurable, days, solved, shrinkage)
    )
    totals = raw_weights.groupBy("run").agg(
        *exprs("sum(stake) AS total", "count(*) AS funds")
    )
    excluded = positions.selectExpr("fund_symbol", "inline(left_out)")
    raw_weights = raw_weights.union(
        excluded.selectExpr("run", "fund_symbol", "return_count", "0D")
    )
    # The totals have only one row per run date, so they are small enough to broadcast.
    return raw_weights.join(broadcast(totals), "run", "left").selectExpr(
        "date_from_unix_date(run) AS week_start",
        "fund_symbol",
        "return_count",
        "coalesce(stake / total, 0) AS weight",
        "sqrt(funds) / total AS portfolio_deviation",
    )


def _build_positions(
    buy_ratings: DataFrame, metrics: DataFrame, block: int
) -> DataFrame:
    """Return each buy-rated fund's ``series``, measurable ``runs`` and ``left_out`` runs."""
    histories = metrics.groupBy("fund_symbol").agg(
        *exprs(collect_series_sql("returns_1w"))
    )
    runs_by_fund = materialize(
        buy_ratings.groupBy("fund_symbol").agg(
            *exprs("collect_list(unix_date(week_start)) AS runs")
        )
    )
    num_funds, num_positions = runs_by_fund.selectExpr(
        "count(*)", "sum(size(runs))"
    ).first()
    num_cores = buy_ratings.sparkSession.sparkContext.defaultParallelism
    fund_groups = math.ceil((num_funds or 1) / (BLOCKS_PER_TASK * block))
    run_groups = math.ceil(min(num_cores / fund_groups, (num_positions or 1) / block))
    partition_id = expr(
        f"pmod(hash(fund_symbol), {fund_groups}) * {run_groups} + run_group"
    )
    runs_in_group = (
        f"filter(runs, run -> pmod(hash(run), {run_groups}) = run_group) AS runs"
    )
    is_measurable = "coalesce(run >= long_from AND run >= varied_from, false)"
    run_with_count = "struct(run AS run, size(filter(series, point -> point.day <= run)) AS return_count)"
    return (
        runs_by_fund.join(histories, "fund_symbol", "left")
        .selectExpr("*", f"explode(sequence(0, {run_groups - 1})) AS run_group")
        .selectExpr(
            "fund_symbol",
            "run_group",
            runs_in_group,
            "coalesce(series, array()) AS series",
        )
        .filter("size(runs) > 0")
        .repartitionById(fund_groups * run_groups, partition_id)
        .selectExpr(
            "*",
            f"get(series, {MIN_RETURNS - 1}).day AS long_from",
            "get(filter(series, point -> point.value != series[0].value), 0).day AS varied_from",
        )
        .selectExpr(
            "fund_symbol",
            "series",
            f"filter(runs, run -> {is_measurable}) AS runs",
            f"transform(filter(runs, run -> NOT {is_measurable}), run -> {run_with_count}) AS left_out",
        )
    )


def _solve_exposures(
    unit_series: np.ndarray, portfolio: np.ndarray, shrinkage: float
) -> np.ndarray:
    """Return the positive root y of y (s y + b) = 1, avoiding catastrophic cancellation."""
    linear_coef = (1 - shrinkage) * (unit_series @ portfolio)
    stable_sum = np.abs(linear_coef) + np.sqrt(linear_coef**2 + 4 * shrinkage)
    return np.where(linear_coef > 0, 2 / stable_sum, stable_sum / (2 * shrinkage))


def _compute_newton_terms(
    unit_series: np.ndarray, portfolio: np.ndarray, shrinkage: float
) -> np.ndarray:
    """Return these funds' contribution to the Jacobian and, in the last row, to the portfolio."""
    exposures = _solve_exposures(unit_series, portfolio, shrinkage)
    slopes = (1 - shrinkage) * exposures**2 / (shrinkage * exposures**2 + 1)
    scaled = unit_series * np.sqrt(slopes)[:, None]
    return np.vstack([scaled.T @ scaled, exposures @ unit_series])


def _compute_newton_step(
    terms: np.ndarray, portfolio: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the residual norm (implied minus current portfolio) and the Newton step."""
    residual = terms[-1] - portfolio
    return float(np.linalg.norm(residual)), np.linalg.solve(
        terms[:-1] + np.eye(len(residual)), residual
    )


def _solve_damped_newton(
    iterates: Portfolios, compute_steps: Callable[[Portfolios], dict[int, tuple]]
) -> Portfolios:
    """Solve all runs together, halving any step that does not reduce the residual norm."""
    iterates, best, solved = dict(iterates), {}, {}
    for _ in range(MAX_ITERATIONS):
        if not iterates:
            return solved
        for run, (residual_norm, step) in compute_steps(iterates).items():
            current = iterates.pop(run)
            if np.linalg.norm(step) <= CONVERGENCE_TOLERANCE * (
                1 + np.linalg.norm(current)
            ):
                solved[run] = current + step
            elif run in best and residual_norm >= best[run][0]:
                iterates[run] = (best[run][1] + current) / 2
            else:
                best[run], iterates[run] = (residual_norm, current), current + step
    raise RuntimeError(f"The weights did not settle in {MAX_ITERATIONS} steps")


def _solve_blockwise(
    positions: DataFrame, days: np.ndarray, shrinkage: float, block: int
) -> tuple[Portfolios, Portfolios]:
    """Return exact portfolios for single-block runs and initial estimates for the others."""
    fund_counts = dict(
        positions.selectExpr("explode(runs) AS run").groupBy("run").count().collect()
    )

    def solve_block(unit_series: np.ndarray, scale: float) -> np.ndarray:
        # The portfolio lies in the span of its funds, so QR reduces the dimension if they are few.
        basis, reduced = np.linalg.qr(unit_series.T)

        def compute_steps(iterates: Portfolios) -> dict:
            return {
                0: _compute_newton_step(
                    scale * _compute_newton_terms(reduced.T, iterates[0], shrinkage),
                    iterates[0],
                )
            }

        return (
            basis @ _solve_damped_newton({0: np.zeros(len(reduced))}, compute_steps)[0]
        )

    def solve_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run, funds in _iter_run_blocks(batches, block=block):
            unit_series = normalize_series(funds, days[days <= run])[0]
            scale = fund_counts[run] / len(funds)
            # The appended 1 sums to the number of blocks in the run.
            yield matrix_to_batch(
                np.append(solve_block(unit_series, scale) / scale, 1)[None], run
            )

    solved, estimated = {}, {}
    for run, _, (*mean, num_blocks) in sum_matrices(
        positions.mapInArrow(solve_partition, MATRIX_ROW_SCHEMA)
    ).collect():
        (solved if num_blocks == 1 else estimated)[run] = np.array(mean)
    return solved, estimated


def _iter_run_blocks(
    batches: Iterator[pa.RecordBatch],
    selected_runs: Container[int] | None = None,
    block: int = FUNDS_PER_BLOCK,
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield a partition's funds for each run, in evenly sized blocks."""
    if not (batches := list(batches)):
        return
    funds = pa.concat_batches(batches).sort_by("fund_symbol")
    batches.clear()
    runs = pc.list_flatten(funds["runs"]).to_numpy()
    parent_indices = pc.list_parent_indices(funds["runs"]).to_numpy()
    for run in np.unique(runs).tolist():
        if selected_runs is None or run in selected_runs:
            fund_indices = parent_indices[runs == run]
            num_blocks = math.ceil(len(fund_indices) / block)
            for block_index in range(num_blocks):
                yield run, _truncate_series_to_run(
                    funds.take(fund_indices[block_index::num_blocks]), run
                )


def _truncate_series_to_run(funds: pa.RecordBatch, run: int) -> pa.RecordBatch:
    """Truncate each fund's ``series`` to the points on or before the run date."""
    points = pc.list_flatten(funds["series"])
    in_range = pc.struct_field(points, "day").to_numpy() <= run
    parent_indices = pc.list_parent_indices(funds["series"]).to_numpy()[in_range]
    offsets = np.searchsorted(parent_indices, np.arange(len(funds) + 1)).astype(
        np.int32
    )
    series = pa.ListArray.from_arrays(offsets, points.filter(in_range))
    return pa.record_batch({"fund_symbol": funds["fund_symbol"], "series": series})


def _compute_distributed_steps(
    positions: DataFrame, days: np.ndarray, iterates: Portfolios, shrinkage: float
) -> dict:
    """Compute the residual norm and step of every run in one scan, shuffling only partial sums."""
    broadcast_iterates = positions.sparkSession.sparkContext.broadcast(iterates)

    def compute_partial_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for run, funds in _iter_run_blocks(batches, broadcast_iterates.value):
            unit_series = normalize_series(funds, days[days <= run])[0]
            yield matrix_to_batch(
                _compute_newton_terms(
                    unit_series, broadcast_iterates.value[run], shrinkage
                ),
                run,
            )

    def compute_run_step(terms: pa.Table) -> pa.Table:
        run = terms["matrix"][0].as_py()
        residual_norm, step = _compute_newton_step(
            rows_to_matrix(terms), broadcast_iterates.value[run]
        )
        return pa.table({"run": [run], "gap": [residual_norm], "step": [step]})

    terms = sum_matrices(positions.mapInArrow(compute_partial_terms, MATRIX_ROW_SCHEMA))
    steps = terms.groupBy("matrix").applyInArrow(
        compute_run_step, "run long, gap double, step array<double>"
    )
    return {
        run: (residual_norm, np.array(step))
        for run, residual_norm, step in steps.collect()
    }


def _compute_unnormalized_weights(
    positions: DataFrame, days: np.ndarray, portfolios: Portfolios, shrinkage: float
) -> DataFrame:
    """Compute the unnormalized weight (``stake``) at which each fund's risk contribution is 1."""
    broadcast_portfolios = positions.sparkSession.sparkContext.broadcast(portfolios)

    def compute_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run, funds in _iter_run_blocks(batches):
            unit_series, deviations = normalize_series(funds, days[days <= run])
            columns = {
                "run": np.full(len(funds), run, np.int32),
                "fund_symbol": funds["fund_symbol"],
                "return_count": funds["series"].value_lengths(),
                "stake": _solve_exposures(
                    unit_series, broadcast_portfolios.value[run], shrinkage
                )
                / deviations,
            }
            yield pa.record_batch(columns)

    schema = "run int, fund_symbol string, return_count int, stake double"
    return positions.mapInArrow(compute_weights, schema)
