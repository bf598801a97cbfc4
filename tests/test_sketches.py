"""Tests that compare approximate query results with exact counts."""

import numpy as np
import pytest
from fundgauge.operators.feature_analysis import PERCENT_LEVELS, VARIABLES
from fundgauge.queries import features
from tests.compare import run_reference_sql


@pytest.fixture(params=["small", "awkward"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    training_set = run_reference_sql("training_set", folder)
    quantiles = features.feature_quantiles_approx(spark, folder).collect()
    assert len(quantiles) == len(VARIABLES) * len(PERCENT_LEVELS)
    for variable, level, row_count, value in quantiles:
        values = training_set[variable].to_numpy()
        rank = row_count * level / 100
        tolerance = row_count / 1000 + 1
        assert row_count == len(values) and value in values
        assert (
            np.sum(values < value) <= rank + tolerance
            and np.sum(values <= value) >= rank - tolerance
        )


@pytest.fixture
def crowd(spark):
    """Symbols with cardinality far above sketch capacity; A has 1% of rows, B just under 0.5%."""
    return spark.range(0, 200_000, numPartitions=1).selectExpr(
        "if(id % 100 = 0, 'A', if(id % 201 = 1, 'B', string(id))) AS fund_symbol",
        "DATE '2025-01-01' AS date",
        "timestamp_ntz '2025-01-01' + make_ym_interval(0, int(id % 3)) AS fetched_at",
    )
