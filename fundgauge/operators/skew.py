"""Aggregations and joins that stay balanced under key skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_first, broadcast, desc

from fundgauge.functions.sql import exprs
from fundgauge.session import get_shuffle_partitions

PROBE_FRACTION = 0.001
MIN_HEAVY_ROWS = 50_000
MAX_SKEWED_KEYS = 10_000


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: str
) -> DataFrame:
    """Return the latest row per key by ``order``, with any extra per-key ``aggregates``.

    Map-side partial aggregation shuffles at most one row per key and task, regardless of how many
    duplicates the key has.
    """
    value_cols = [name for name in rows.columns if name not in (*keys, *order)]
    latest = rows.groupBy(*keys).agg(
        *exprs(
            f"max(struct({', '.join([*order, *value_cols])})) AS winner",
            *(f"{aggregate} AS {name}" for name, aggregate in aggregates.items()),
        )
    )
    columns = [
        name if name in keys else f"winner.{name} AS {name}" for name in rows.columns
    ]
    return latest.selectExpr(*columns, *aggregates)


def heavy_key_test(rows: DataFrame, keys: Sequence[str]) -> str | None:
    """Return a SQL predicate that matches skewed keys, or None if there are none.

    A key is skewed if it has more rows than an average shuffle partition. Counts are estimated
    from a sample of the key columns. They only decide which rows use the skew-handling plan, and
    both plans are exact, so sampling error never changes a result.
    """
    key_hash = f"xxhash64({', '.join(keys)})"
    sample = rows.selectExpr(f"{key_hash} AS key_hash").sample(PROBE_FRACTION, seed=0)
    counts = sample.rollup("key_hash").count()
    top_counts = (
        counts.filter(f"count >= {MIN_HEAVY_ROWS * PROBE_FRACTION}")
        .orderBy(desc("count"), asc_nulls_first("key_hash"))
        .take(MAX_SKEWED_KEYS + 1)
    )
    if not top_counts:
        return None
    total, *candidates = top_counts
    rows_per_partition = total["count"] / get_shuffle_partitions(rows.sparkSession)
    skewed_hashes = [
        f"{row.key_hash}L" for row in candidates if row["count"] > rows_per_partition
    ]
    return f"{key_hash} IN ({', '.join(skewed_hashes)})" if skewed_hashes else None


def skew_aware_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to a ``table`` with few rows per key.

    The table is broadcast if it is within the session's broadcast threshold. Otherwise, skewed
    keys are salted across all shuffle partitions, and only their table rows are replicated.
    ``how`` must be inner, left, left_semi or left_anti.
    """
    keys = list(keys)
    if _fits_broadcast(table):
        return rows.join(broadcast(table), keys, how)
    is_skewed = heavy_key_test(rows, keys)
    if is_skewed is None:
        return rows.join(table, keys, how)
    num_salts = f"if({is_skewed}, {get_shuffle_partitions(rows.sparkSession)}, 1)"
    # Salt by source partition ID: it is stable across task retries and spreads exact duplicates.
    salted = rows.selectExpr("*", f"pmod(spark_partition_id(), {num_salts}) AS salt")
    replicated = table.selectExpr("*", f"explode(sequence(0, {num_salts} - 1)) AS salt")
    return salted.join(replicated, [*keys, "salt"], how).drop("salt")


def _fits_broadcast(table: DataFrame) -> bool:
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        <= threshold
    )
