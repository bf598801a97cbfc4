"""Check factor loadings, risk parity weights and trades against dense matrix results and known values."""

import numpy as np
import pytest

from fundgauge.operators.allocation import compute_risk_parity_weights
from fundgauge.operators.factors import compute_factor_loadings
from fundgauge.operators.outcomes import simulate_trades
from fundgauge.queries import risk
from tests.builders import (
    make_bars_df,
    bar_date,
    make_df,
    make_funds_df,
    collect_sorted_tuples,
)
from tests.compare import connect_duckdb, run_reference_sql
from tests.work import shuffled

RATINGS_SCHEMA = "fund_symbol string, week_start date, rated_class int"
RETURNS_SCHEMA = "fund_symbol string, date date, returns_1w double"


def pivot_eligible_funds(pdf, value_col):
    """Pivot to a date-by-fund matrix, keeping non-constant funds with at least 30 values."""
    wide = pdf.pivot(index="date", columns="fund_symbol", values=value_col).astype(
        float
    )
    return wide.loc[:, (wide.count() >= 30) & (wide.nunique() > 1)]


def assert_equal_risk_contributions(weights_df, returns, shrinkage=0.1):
    for week, portfolio in (
        weights_df.toPandas().set_index("fund_symbol").groupby("week_start")
    ):
        history = returns[
            (returns.date <= week) & returns.fund_symbol.isin(portfolio.index)
        ].dropna()
        counts = history.fund_symbol.value_counts().reindex(
            portfolio.index, fill_value=0
        )
        assert (portfolio.return_count == counts).all()
        wide = pivot_eligible_funds(history, "returns_1w")
        assert (portfolio.weight.drop(wide.columns) == 0).all()
        if wide.empty:
            assert portfolio.portfolio_deviation.isna().all()
            continue
        scaled = ((wide - wide.mean()) / np.sqrt(wide.count() - 1)).fillna(0).to_numpy()
        covariance = (1 - shrinkage) * scaled.T @ scaled + shrinkage * np.diag(
            wide.var()
        )
        weights = portfolio.weight[wide.columns].to_numpy()
        contributions = weights * (covariance @ weights)
        assert weights.min() > 0 and weights.sum() == pytest.approx(1, abs=1e-12)
        np.testing.assert_allclose(contributions, contributions.mean(), rtol=1e-9)
        np.testing.assert_allclose(
            portfolio.portfolio_deviation, contributions.sum() ** 0.5, rtol=1e-9
        )


@pytest.mark.parametrize("tables", ["small", "awkward"])
def test_buy_list_allocation_has_equal_risk_contributions(spark, request, tables):
    folder = request.getfixturevalue(tables)
    weights_df = risk.buy_list_allocation(spark, folder)
    buy_ratings = (
        run_reference_sql("settled_ratings", folder)
        .to_pandas()
        .query("rated_class > 2")
    )
    keys = ["week_start", "fund_symbol"]
    assert collect_sorted_tuples(weights_df, *keys) == sorted(
        buy_ratings[keys].itertuples(index=False)
    )
    returns = spark.read.parquet(f"{folder}/fund_metrics.parquet")
    assert_equal_risk_contributions(
        weights_df, returns.select("fund_symbol", "date", "returns_1w").toPandas()
    )


@pytest.mark.parametrize("block", [2048, 16])
def test_risk_parity_handles_collinear_and_missing_returns_across_block_sizes(
    spark, block
):
    rng = np.random.default_rng(0)
    return_matrix = rng.choice([-1, 1, 1], (90, 1)) * rng.normal(size=60)
    return_matrix[30:] += rng.normal(size=(60, 60))
    return_matrix *= 10.0 ** rng.integers(-4, 3, (90, 1))
    return_matrix[60:][rng.random((30, 60)) < 0.3], return_matrix[89] = np.nan, 0.5
    rows = [
        (f"F{f}", bar_date(n + 1), return_matrix[f, n])
        for f, n in np.argwhere(~np.isnan(return_matrix)).tolist()
    ]
    ratings = [(f"F{fund}", bar_date(n), 3) for fund in range(91) for n in (29, 45, 60)]
    returns = make_df(spark, RETURNS_SCHEMA, rows)
    ratings = make_df(spark, RATINGS_SCHEMA, ratings)
    weights_df = compute_risk_parity_weights(ratings, returns, 0.02, block)
    assert weights_df.count() == 3 * 91
    assert_equal_risk_contributions(weights_df, returns.toPandas(), 0.02)


def test_risk_parity_matrix_is_not_shuffled_once_per_task(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    funds = spark.range(300, numPartitions=8).selectExpr("string(id) AS fund_symbol")
    fund_dates = funds.selectExpr(
        "*", f"explode(sequence(DATE '{bar_date(1)}', DATE '{bar_date(200)}')) AS date"
    )
    returns = fund_dates.selectExpr(
        "*", "hash(*) / 1e11 + hash(date) / 1e11 AS returns_1w"
    )
    ratings = funds.selectExpr(
        "*", f"DATE '{bar_date(200)}' AS week_start", "3 AS rated_class"
    )
    with shuffled(spark) as shuffle_stats:
        assert (
            compute_risk_parity_weights(ratings, returns, block=100)
            .where("weight > 0")
            .count()
            == 300
        )
    assert shuffle_stats.size < 25 * 200 * 200 * 8


@pytest.mark.parametrize("tables", ["small", "awkward"])
def test_factor_loadings_match_numpy_svd(spark, request, tables):
    folder = request.getfixturevalue(tables)
    daily_changes = run_reference_sql("daily_changes", folder).to_pandas()
    symbols = connect_duckdb(folder).sql("SELECT symbol FROM funds").df().symbol
    wide = pivot_eligible_funds(
        daily_changes[daily_changes.fund_symbol.isin(symbols)], "daily_return"
    )
    centred = ((wide - wide.mean()) / wide.abs().max()).fillna(0).to_numpy()
    _, singular_values, components = np.linalg.svd(
        centred / np.linalg.norm(centred, axis=0), False
    )
    loadings = (
        components[:3].T * singular_values[:3] * np.sign(components[:3].sum(axis=1))
    )

    actual = risk.return_factors(spark, folder).toPandas()
    actual = actual.pivot(index="fund_symbol", columns="factor_no")
    assert list(actual.index) == list(wide.columns)
    assert (actual.return_count[1] == wide.count()).all()
    np.testing.assert_allclose(actual.loading, loadings, atol=1e-9)
    np.testing.assert_allclose(
        actual.explained_share.iloc[0], (loadings**2).mean(axis=0)
    )


def test_collinear_funds_yield_one_factor_even_if_squared_returns_overflow(spark):
    closes = {"A": [1, 2] * 20, "WILD": [1e-100, 1e100] * 20, "AGAINST": [2, 1] * 20}
    closes |= {"SHORT": [1, 3] * 15, "FLAT": [2**n for n in range(40)]}
    bars = make_bars_df(spark, UNLISTED=[1, 2, 5] * 20, **closes)
    approx_one = pytest.approx(1)
    assert collect_sorted_tuples(
        compute_factor_loadings(bars, make_funds_df(spark, *closes))
    ) == [
        ("A", 1, 39, approx_one, approx_one),
        ("AGAINST", 1, 39, pytest.approx(-1), approx_one),
        ("WILD", 1, 39, approx_one, approx_one),
    ]


def test_trades_open_on_buy_stay_open_on_hold_and_close_on_sell(spark):
    bars = make_bars_df(spark, A=[8, 4, 0, 16, 10, 5], WILD=[1e-200, 1e200])
    class_by_bar = {0: 4, 1: 3, 2: 2, 3: 4, 4: 0, 5: 1, 7: 3, 8: 1, 9: 3, 30: 0}
    ratings = [
        ("A", bar_date(n), rated_class) for n, rated_class in class_by_bar.items()
    ] + [("WILD", bar_date(1), 3)]
    assert collect_sorted_tuples(
        simulate_trades(make_df(spark, RATINGS_SCHEMA, ratings), bars)
    ) == [
        ("A", bar_date(1), bar_date(4), bar_date(1), bar_date(4), 2, 1, -0.5),
        ("A", bar_date(7), bar_date(8), bar_date(6), bar_date(6), 0, 0, 0),
        ("A", bar_date(9), None, bar_date(6), bar_date(6), 0, 0, 0),
        ("WILD", bar_date(1), None, bar_date(1), bar_date(2), 1, None, 0),
    ]
