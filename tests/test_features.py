import pytest

from fundgauge.model.scaling import Scaler
from fundgauge.operators import features
from fundgauge.operators.metrics import get_latest_metrics
from fundgauge.schemas import FUND_METRICS
from tests.builders import (
    collect_column,
    make_df,
    make_funds_df,
    metric_rows,
    collect_sorted_tuples,
)


def make_metrics_df(spark, **values_by_symbol):
    rows = [
        row
        for symbol, values in values_by_symbol.items()
        for row in metric_rows(symbol, **values)
    ]
    return make_df(spark, FUND_METRICS, reversed(rows))


def test_forward_fills_nulls_within_each_fund(spark):
    metrics = make_metrics_df(
        spark, A={"rsi_14": [None, 1, None, 3, None]}, B={"rsi_14": [None]}
    )
    filled_df = features.build_features(metrics)
    assert collect_column(filled_df, "rsi_14") == [1, 1, 1, 3, 3, None]
    assert collect_column(filled_df, "lookahead_fills") == [1, 0, 0, 0, 0, 0]
    no_lookahead_df = features.build_features(metrics, lookahead=False)
    assert collect_column(no_lookahead_df, "rsi_14") == [None, 1, 1, 3, 3, None]


def test_ratios_use_values_from_the_same_row(spark):
    metrics = make_metrics_df(
        spark, A={"close_price": [10, 20, None], "sma_50": [5, None, 4]}
    )
    assert collect_column(features.build_features(metrics), "price_to_sma50") == [
        2,
        2,
        2,
    ]
    latest_df = features.get_latest_complete_rows(metrics)
    assert collect_sorted_tuples(latest_df, "close_price", "price_to_sma50") == [
        (20, 2)
    ]


def test_labels_use_five_row_forward_return_per_fund(spark):
    metrics = make_metrics_df(
        spark, A={"close_price": [100] * 5 + [110] * 7}, B={"close_price": [200] * 6}
    )
    expected = [4, 4, 4, 4, 4, 2, 2, *[None] * 5, 2, *[None] * 5]
    assert collect_column(features.compute_return_labels(metrics), "label") == expected


def test_horizon_thresholds_and_unknown_label_are_configurable(spark):
    metrics = make_metrics_df(spark, A={"close_price": [100, 104, 80]})
    labelled_df = features.with_labels(
        metrics, horizon=1, move=0.02, strong_move=0.1, unknown_label=2
    )
    assert collect_column(labelled_df, "label") == [3, 0, 2]


def test_feature_lookback_is_limited_to_latest_300_rows(spark):
    metrics = make_metrics_df(
        spark, IN={"rsi_14": [7] + [None] * 299}, OUT={"rsi_14": [7] + [None] * 300}
    )
    assert collect_sorted_tuples(
        features.get_latest_complete_rows(metrics), "fund_symbol", "rsi_14"
    ) == [("IN", 7)]
    funds = make_funds_df(spark, "IN", "OUT", "NEW")
    unscorable_df = features.find_unscorable_funds(
        funds, features.get_latest_feature_values(metrics)
    )
    assert collect_sorted_tuples(unscorable_df, "symbol", "reason", "metric_rows") == [
        ("NEW", "no_metrics", 0),
        ("OUT", "incomplete_features", 300),
    ]


def test_scaler_uses_population_stddev_and_zeroes_constant_features(spark):
    metrics = make_metrics_df(spark, A={"rsi_14": [1, 2, 3], "returns_1w": [0.1] * 3})
    features_df = features.compute_row_features(metrics)
    z_score_exprs = [
        f"{score} AS {name}"
        for name, score in Scaler.fit(features_df).z_scores().items()
    ]
    scaled_df = features_df.selectExpr("fund_symbol", "date", *z_score_exprs)
    assert collect_column(scaled_df, "rsi_14") == pytest.approx(
        [-1.224745, 0, 1.224745]
    )
    assert collect_column(scaled_df, "returns_1w") == [0, 0, 0]


@pytest.mark.parametrize(
    ("symbol", "expected"),
    [("B", "BB"), ("b", ""), ("B' OR '1' = '1", ""), ("", "AAB"), (None, "AAB")],
)
def test_get_latest_metrics_filters_by_optional_symbol(spark, symbol, expected):
    metrics = make_metrics_df(spark, A={"volume": [1, 2]}, B={"volume": [1, 2]})
    assert collect_column(
        get_latest_metrics(metrics, symbol, rows=3), "fund_symbol"
    ) == list(expected)
