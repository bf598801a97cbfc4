"""Tests that skew-aware plans spread hot keys across partitions without changing results."""

import pytest

from fundgauge.operators import ordered, skew
from fundgauge.queries.catalog import QUERIES
from tests.builders import collect_sorted_tuples
from tests.compare import assert_same_rows, run_reference_sql

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def get_max_partition_share(df, partition_expr="spark_partition_id()"):
    sizes = [
        row[1]
        for row in df.selectExpr(f"{partition_expr} AS task")
        .groupBy("task")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.fixture
def lopsided(spark):
    """A skewed DataFrame of 600,000 rows, a third of which are duplicates with key 0."""
    return spark.range(600_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id % 5000) AS key"
    )


def test_detects_only_hot_keys(spark, lopsided):
    assert collect_sorted_tuples(
        lopsided.filter(skew.heavy_key_test(lopsided, ["key"])).distinct()
    ) == [(0,)]
    assert skew.heavy_key_test(lopsided.filter("key > 0"), ["key"]) is None
    assert skew.heavy_key_test(lopsided.filter("key = 0"), ["key"]) is not None


def test_skew_aware_join_spreads_hot_key_above_broadcast_threshold(
    spark, configure, lopsided
):
    configure(NO_BROADCAST | NO_COALESCING)
    lookup_df = spark.range(4000).selectExpr("id AS key", "-id AS value")
    assert get_max_partition_share(lopsided.join(lookup_df, "key", "left")) > 1 / 3
    assert (
        get_max_partition_share(
            skew.skew_aware_join(lopsided, lookup_df, ["key"], "left")
        )
        < 1 / 4
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, configure, lopsided, how):
    configure(NO_BROADCAST)
    lookup_df = spark.range(4000).selectExpr("id AS key", "-id AS value")
    salted_df = skew.skew_aware_join(lopsided, lookup_df, ["key"], how)
    plain_df = lopsided.join(lookup_df, "key", how)
    assert_same_rows(*(df.groupBy(*df.columns).count() for df in (salted_df, plain_df)))


def test_range_partitioning_splits_groups_and_preserves_window_results(
    spark, configure
):
    configure(NO_COALESCING)
    input_df = spark.range(3000).selectExpr(
        "id", "greatest(id % 9, 6) AS part", "nullif(id % 4, 0) AS x"
    )
    partitioned_df = ordered.range_partition(input_df, ["part", "id"])
    assert get_max_partition_share(partitioned_df, ordered.SLICE_COLUMN) < 0.2

    def apply_windows(df):
        totals_df = ordered.with_running_totals(df, ["part"], ["id"], total="id")
        return ordered.with_previous(totals_df, ["part"], ["id"], ["x"]).drop(
            ordered.SLICE_COLUMN
        )

    assert collect_sorted_tuples(
        apply_windows(partitioned_df)
    ) == collect_sorted_tuples(apply_windows(input_df))
    numbered_df = ordered.with_position(input_df, [], ["id"])
    assert numbered_df.filter("position = id AND group_rows = 3000").count() == 3000


@pytest.mark.parametrize(
    "name",
    [
        "feature_rank_correlation",
        "feature_drift",
        "indicators_as_known",
        "point_in_time_features",
        "constraint_violations",
        "lookalike_fund_groups",
    ],
)
def test_skew_aware_plans_match_reference_sql(
    spark, configure, monkeypatch, awkward, name
):
    # Treat half of the keys as hot so that both plans run and their results are combined.
    def fake_hot_key_predicate(df, keys):
        return f"xxhash64({', '.join(keys)}) > 0"

    configure(NO_BROADCAST | NO_COALESCING)
    for module in ("skew", "price_audit", "feature_analysis"):
        monkeypatch.setattr(
            f"fundgauge.operators.{module}.heavy_key_test", fake_hot_key_predicate
        )
    assert_same_rows(QUERIES[name](spark, awkward), run_reference_sql(name, awkward))
