"""Tests for random forests on large datasets, which are trained from aggregated class counts."""

from dataclasses import replace

import numpy as np
import pytest

from fundgauge.model import explain
from fundgauge.schemas import BAR_KEY, FEATURES
from tests.builders import bar_date


def planted(spark, num_rows):
    """Generate synthetic rows whose label is a step function of the first feature.

    The last feature is constant.
    """
    feature_exprs = [
        f"pmod(xxhash64(id, {n}), 1000) / 1000 AS {name}"
        for n, name in enumerate(FEATURES)
    ]
    return (
        spark.range(num_rows)
        .selectExpr(
            "string(id DIV 200) AS fund_symbol",
            f"DATE '{bar_date(1)}' + int(id % 200) AS date",
            *feature_exprs[:-1],
            f"1D AS {FEATURES[-1]}",
        )
        .selectExpr(
            "*", "date + 5 AS exit_date", f"1 + int(3 * {FEATURES[0]}) AS label"
        )
    )


def test_large_test_set_is_scored_in_more_partitions_than_cores(spark, monkeypatch):
    monkeypatch.setattr(explain, "MAX_ROWS_PER_TASK", 100)
    cores = spark.sparkContext.defaultParallelism
    repartitioned_df = explain._repartition_for_scoring(
        planted(spark, 300 * cores), 300 * cores
    )
    assert repartitioned_df.rdd.getNumPartitions() == 3 * cores
