"""Jobs that store long histories must not shuffle them repeatedly."""

from datetime import timedelta

import pytest

from fundgauge.operators import skew
from fundgauge.operators.as_known import compute_point_in_time_metrics
from fundgauge.operators.bars import get_latest_bars, get_latest_bars_by_fund
from fundgauge.operators.indicators import with_indicators
from fundgauge.schemas import PRICE_BARS, PRICE_FETCHES, PRICE_LINES
from fundgauge.store import table
from fundgauge.streaming.metrics import collect_continuously
from tests.builders import OLD_TIMESTAMP, bar_date, make_df, collect_sorted_tuples
from tests.work import shuffled

# Synthetic prices: 300 bars for each of ten funds.
SYMBOLS = [f"F{n}" for n in range(10)]
BARS = [
    (n, SYMBOLS[n % 10], bar_date(1 + n // 10), 50.0 + n % 7, 1, OLD_TIMESTAMP)
    for n in range(3000)
]


@pytest.fixture
def deliveries(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "4k"})
    return make_df(spark, PRICE_BARS, BARS)


def test_audits_are_not_shuffled_once_per_bar(spark, deliveries):
    audit_rows = [
        (s, bar_date(n), OLD_TIMESTAMP + timedelta(n))
        for s in SYMBOLS
        for n in range(60, 300, 7)
    ]
    audits = make_df(
        spark, "fund_symbol string, week_start date, known_at timestamp_ntz", audit_rows
    )
    with shuffled(spark) as shuffle_stats:
        actual = compute_point_in_time_metrics(deliveries, audits).collect()
    assert sorted((r.fund_symbol, bar_date(r.known_bars)) for r in actual) == [
        row[:2] for row in audit_rows
    ]
    assert shuffle_stats.rows < 6 * len(BARS) + 20 * len(audit_rows)


def test_skewed_fund_is_deduplicated_before_repartitioning(spark, monkeypatch):
    monkeypatch.setattr(skew, "PROBE_FRACTION", 1.0)
    monkeypatch.setattr(skew, "MIN_HEAVY_ROWS", 1000)
    skewed_rows = [
        (len(BARS) + n, "F0", bar_date(1 + n % 2), 1.0 + n, 1, OLD_TIMESTAMP)
        for n in range(9000)
    ]
    raw_bars = make_df(spark, PRICE_BARS, BARS + skewed_rows)
    with shuffled(spark) as shuffle_stats:
        actual = collect_sorted_tuples(get_latest_bars_by_fund(raw_bars))
    assert actual == collect_sorted_tuples(get_latest_bars(raw_bars))
    assert shuffle_stats.rows < 1.2 * len(BARS)
