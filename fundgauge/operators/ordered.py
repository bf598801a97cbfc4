"""Running totals and lagged values for skewed groups that may be too large for one task.

A window function sends an entire group to one task. :func:`range_partition` instead splits the
rows into balanced, contiguous ranges. For range-partitioned input, the functions here evaluate the
window within each partition and carry over the results of preceding partitions. For other input,
they use a regular window.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from fundgauge.functions.sql import FULL_PARTITION_FRAME, CUMULATIVE_FRAME, exprs, over
from fundgauge.session import materialize

SLICE_COLUMN = "slice_no"


def range_partition(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Range-partition ``df`` by ``order_cols`` and add the partition ID as ``slice_no``.

    The result is checkpointed so that every later pass sees the same partition boundaries.
    """
    partitioned_df = df.repartitionByRange(*order_cols)
    return materialize(
        partitioned_df.selectExpr("*", f"spark_partition_id() AS {SLICE_COLUMN}")
    )


def apply_with_skew_split(
    df: DataFrame,
    skew_condition: str | None,
    light: Callable[[DataFrame], DataFrame],
    heavy: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``heavy`` to rows matching the SQL ``skew_condition`` and ``light`` to the rest."""
    if skew_condition is None:
        return light(df)
    return light(df.filter(f"NOT ({skew_condition})")).unionByName(
        heavy(df.filter(skew_condition))
    )


def with_running_totals(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], **weights: str
) -> DataFrame:
    """Add a per-group cumulative sum of each weight expression, named after its keyword.

    The group columns and weights must be non-null.
    """
    is_range_partitioned = SLICE_COLUMN in df.columns
    partition_cols = (
        [*group_cols, SLICE_COLUMN] if is_range_partitioned else list(group_cols)
    )
    running_window = over(partition_cols, order_cols, CUMULATIVE_FRAME)
    local_sums_df = df.selectExpr(
        "*", *(f"sum({w}) {running_window} AS {name}" for name, w in weights.items())
    )
    if not is_range_partitioned:
        return local_sums_df
    totals_df = df.groupBy(*partition_cols).agg(
        *exprs(*(f"sum({w}) AS {n}" for n, w in weights.items()))
    )
    offset_window = over(group_cols, [SLICE_COLUMN], CUMULATIVE_FRAME)
    offsets_df = totals_df.selectExpr(
        *partition_cols,
        *(f"sum({name}) {offset_window} - {name} AS {name}_before" for name in weights),
    )
    return local_sums_df.join(offsets_df, partition_cols).selectExpr(
        *df.columns, *(f"{name}_before + {name} AS {name}" for name in weights)
    )


def with_position(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add each row's zero-based ``position`` in its group, and the group size as ``group_rows``.

    If ``group_cols`` is empty, the whole table is one group. The group columns must be non-null.
    """
    partition_cols = [*group_cols, SLICE_COLUMN]
    partitioned_df = range_partition(df, [*group_cols, *order_cols])
    sizes_df = partitioned_df.groupBy(*partition_cols).agg(*exprs("count(*) AS size"))
    offsets_df = sizes_df.selectExpr(
        *partition_cols,
        f"sum(size) {over(group_cols, [SLICE_COLUMN], CUMULATIVE_FRAME)} - size AS rows_before",
        f"sum(size) {over(group_cols, [SLICE_COLUMN], FULL_PARTITION_FRAME)} AS group_rows",
    )
    return (
        partitioned_df.selectExpr(
            "*", f"row_number() {over(partition_cols, order_cols)} AS in_slice"
        )
        .join(offsets_df, partition_cols)
        .selectExpr(*df.columns, "rows_before + in_slice - 1 AS position", "group_rows")
    )


def with_previous(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add ``previous``, a struct of the prior row's ``value_cols`` (null for a group's first row).

    The group columns must be non-null.
    """
    struct_expr = f"struct({', '.join(value_cols)})"
    if SLICE_COLUMN not in df.columns:
        return df.selectExpr(
            "*", f"lag({struct_expr}) {over(group_cols, order_cols)} AS previous"
        )
    partition_cols = [*group_cols, SLICE_COLUMN]
    boundary_values_df = (
        df.groupBy(*partition_cols)
        .agg(
            *exprs(f"max_by({struct_expr}, struct({', '.join(order_cols)})) AS ending")
        )
        .selectExpr(
            *partition_cols,
            f"lag(ending) {over(group_cols, [SLICE_COLUMN])} AS before_slice",
        )
    )
    return (
        df.selectExpr(
            "*",
            f"lag({struct_expr}) {over(partition_cols, order_cols)} AS within_slice",
        )
        .join(boundary_values_df, partition_cols)
        .selectExpr(*df.columns, "coalesce(within_slice, before_slice) AS previous")
    )
