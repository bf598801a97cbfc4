"""Check physical plans for shuffle counts, column pruning and the absence of Cartesian joins."""

import io
import re
from contextlib import redirect_stdout

import pytest

from fundgauge.queries import features, indicators, ratings, risk, stored


def get_query_plan(df):
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def nodes(df):
    return re.findall(r"^\(\d+\) (\w+)", get_query_plan(df), re.MULTILINE)


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (indicators.technical_indicators, 2),
        (indicators.latest_indicators, 2),
        (indicators.indicator_window_sweep, 2),
        (indicators.smoothed_indicators, 2),
        (indicators.sma_crossovers, 1),
        (indicators.rsi_episodes, 1),
        (features.training_set, 1),
        (features.latest_complete_row, 1),
        (features.feature_statistics, 2),
        (ratings.predictions_with_fund, 0),
        (ratings.latest_recommendations, 0),
        (ratings.rating_periods, 2),
        (ratings.rating_trades, 3),
        (risk.fund_drawdowns, 2),
        (stored.metrics_by_symbol, 0),
        (stored.training_window, 0),
    ],
)
def test_plan_has_expected_shuffles_and_no_python_udfs_or_nested_loop_joins(
    spark, tiny, query, shuffles
):
    plan_nodes = nodes(query(spark, tiny))
    assert plan_nodes.count("Exchange") == shuffles
    assert not [
        node
        for node in plan_nodes
        if re.search("Python|Pandas|Cartesian|NestedLoop", node)
    ]


@pytest.mark.parametrize(
    "query",
    [indicators.technical_indicators, indicators.latest_indicators],
)
def test_raw_bars_are_partially_aggregated_before_first_shuffle(
    spark, configure, tiny, query
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan_nodes = nodes(query(spark, tiny))
    assert "SortAggregate" in plan_nodes[: plan_nodes.index("Exchange")]


@pytest.mark.parametrize(
    "query", [indicators.technical_indicators, features.training_set]
)
def test_all_windows_share_one_sort(spark, tiny, query):
    plan_nodes = nodes(query(spark, tiny))
    assert "Sort" not in plan_nodes[plan_nodes.index("Window") :]


def test_scan_prunes_unused_columns(spark, tiny):
    expected_schema = "struct<fund_symbol:string,date:date,close_price:decimal(10,2)>"
    assert f"ReadSchema: {expected_schema}" in get_query_plan(
        features.return_labels(spark, tiny)
    )


def test_category_leaders_applies_window_group_limit_before_shuffle(spark, tiny):
    assert re.search(
        r"row_number\(\), 5, Partial",
        get_query_plan(indicators.category_leaders(spark, tiny)),
    )


def test_audits_join_bar_versions_on_fund_and_month(spark, tiny):
    join_keys = re.findall(
        r"Left keys.*", get_query_plan(indicators.indicators_as_known(spark, tiny))
    )
    assert len(join_keys) == 1 and re.search(r"fund_symbol#\d+, month#", join_keys[0])


def test_funds_table_is_not_broadcast_above_threshold(spark, configure, tiny):
    assert "BroadcastExchange" in nodes(ratings.predictions_with_fund(spark, tiny))
    configure({"spark.sql.autoBroadcastJoinThreshold": "100"})
    assert "BroadcastExchange" not in nodes(ratings.predictions_with_fund(spark, tiny))
