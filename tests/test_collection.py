import json

import pytest
from fundgauge.operators.indicators import with_indicators
from fundgauge.plans import prices
from fundgauge.schemas import METRIC_UPDATES, PRICE_BARS, PRICE_FETCHES, PRICE_LINES
from fundgauge.sources.inputs import read_input
from fundgauge.store import tables
from tests.builders import collect_column

RAMP = [99.0 + n for n in range(1, 301)]


def read_quarantine(store, source):
    return store.read(tables.quarantine_of(source))


def test_records_failed_and_empty_responses(spark, store, awkward):
    prices.unpack_responses(store, read_input(spark, awkward, "price_fetches"))
    reasons = collect_column(
        store.read(tables.UNUSABLE_RESPONSES), "reason", "fetch_id"
    )
    assert reasons == ["failed"] * 4 + ["empty"] * 2
