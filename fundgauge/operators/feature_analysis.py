"""Feature and label diagnostics: class balance, redundancy, predictive power and drift."""

from collections.abc import Sequence
from datetime import date
from itertools import combinations

from pyspark.sql import DataFrame

from fundgauge.functions.numbers import correlation, snap_to_zero, safe_divide
from fundgauge.functions.ratings import CLASSES
from fundgauge.functions.sql import CUMULATIVE_FRAME, exprs, literal, over
from fundgauge.operators.features import build_features, training_rows
from fundgauge.operators.ordered import (
    SLICE_COLUMN,
    range_partition,
    apply_with_skew_split,
    with_running_totals,
)
from fundgauge.operators.skew import heavy_key_test, skew_aware_join
from fundgauge.schemas import FEATURES

VARIABLES = (*FEATURES, "future_return")
PERCENT_LEVELS = (1, 5, 20, 40, 50, 60, 80, 95, 99)

# A quantile's rank error is at most the row count divided by this value.
QUANTILE_ACCURACY = 4_000

MIN_RANKED_FUNDS = 3


def _unpivot_sql(columns: Sequence[str], name_col: str, value_col: str) -> str:
    stack_args = ", ".join(f"'{column}', {column}" for column in columns)
    return f"stack({len(columns)}, {stack_args}) AS ({name_col}, {value_col})"


def compute_label_distribution(training: DataFrame, funds: DataFrame) -> DataFrame:
    """Compute the row count, share and mean return of all five classes per category and month."""
    per_fund = training.groupBy(
        "fund_symbol", *exprs("trunc(date, 'month') AS month_start")
    ).agg(
        *exprs(
            *(f"count_if(label = {c}) AS rows_{c}" for c in CLASSES),
            *(
                f"sum(future_return) FILTER (WHERE label = {c}) AS sum_{c}"
                for c in CLASSES
            ),
        )
    )
    class_stats = ", ".join(
        f"struct(sum(rows_{c}) AS size, sum(sum_{c}) AS total)" for c in CLASSES
    )
    total_rows = " + ".join(f"rows_{c}" for c in CLASSES)
    return (
        per_fund.join(
            funds.selectExpr("symbol AS fund_symbol", "category"), "fund_symbol", "left"
        )
        .groupBy("category", "month_start")
        .agg(*exprs(f"array({class_stats}) AS cells", f"sum({total_rows}) AS all_rows"))
        .selectExpr("*", "posexplode(cells) AS (label, cell)")
        .selectExpr(
            "category",
            "month_start",
            "label",
            "cell.size AS training_rows",
            "cell.size / all_rows AS share",
            f"{snap_to_zero(safe_divide('cell.total', 'cell.size'))} AS mean_future_return",
        )
    )


def compute_feature_correlations(training: DataFrame) -> DataFrame:
    """Compute pairwise Pearson correlations of the features and the future return in one pass.

    One aggregate per pair would be too wide for Spark's code generation. Instead, each variable is
    aggregated with the next half of the variables in cyclic order, which covers every pair.
    """
    num_variables = len(VARIABLES)
    offsets = range(1, num_variables // 2 + 1)
    covariance_exprs = [
        f"covar_pop(value, all[(place + {offset}) % {num_variables}])"
        for offset in offsets
    ]
    per_variable = (
        training.selectExpr(f"array({', '.join(VARIABLES)}) AS all")
        .selectExpr("all", "posexplode(all) AS (place, value)")
        .groupBy("place")
        .agg(
            *exprs(
                "count(*) AS size",
                "CASE WHEN min(value) < max(value) THEN var_pop(value) END AS variance",
                f"array({', '.join(covariance_exprs)}) AS covariances",
            )
        )
    )
    moments = per_variable.selectExpr(
        "coalesce(max(size), 0) AS training_rows",
        "sort_array(collect_list(struct(place, variance, covariances))) AS moments",
    )
    pairs = [
        f"'{VARIABLES[a]}', '{VARIABLES[b]}', "
        + (f"{a}, {b}" if b - a in offsets else f"{b}, {a}")
        for a, b in combinations(range(num_variables), 2)
    ]
    pearson = correlation(
        f"get(moments, one).covariances[pmod(other - one, {num_variables}) - 1]",
        "get(moments, one).variance",
        "get(moments, other).variance",
    )
    return moments.selectExpr(
        "*",
        f"stack({len(pairs)}, {', '.join(pairs)}) AS (variable_a, variable_b, one, other)",
    ).selectExpr(
        "variable_a", "variable_b", "training_rows", f"{pearson} AS correlation"
    )


def compute_feature_quantiles(
    training: DataFrame, levels: Sequence[int] = PERCENT_LEVELS
) -> DataFrame:
    """Approximate the percentiles of each feature and the future return with mergeable sketches."""
    probabilities = f"array({', '.join(f'{level / 100}D' for level in levels)})"
    summaries = training.selectExpr(
        "count(*) AS training_rows",
        *(
            f"percentile_approx({v}, {probabilities}, {QUANTILE_ACCURACY}) AS {v}"
            for v in VARIABLES
        ),
    )
    by_level = f"map_from_arrays(array({', '.join(map(str, levels))}), quantiles)"
    return (
        summaries.filter("training_rows > 0")
        .selectExpr(_unpivot_sql(VARIABLES, "variable", "quantiles"), "training_rows")
        .selectExpr("*", f"explode({by_level}) AS (percent_level, quantile_value)")
        .selectExpr("variable", "percent_level", "training_rows", "quantile_value")
    )


def feature_drift(metrics: DataFrame, baseline_end: date) -> DataFrame:
    """Compute each month's exact Kolmogorov-Smirnov distance from data before ``baseline_end``.

    Rows are first aggregated to value counts, which are accumulated within range partitions. The
    two empirical CDFs differ most at, or just below, one of the month's own values, so the
    baseline does not need to be replicated for each month.
    """
    month_expr = (
        f"CASE WHEN date >= {literal(baseline_end)} THEN trunc(date, 'month') END"
    )
    counts = (
        build_features(metrics)
        .selectExpr(
            f"{month_expr} AS month_start", _unpivot_sql(FEATURES, "feature", "value")
        )
        .filter("value IS NOT NULL")
        .groupBy("feature", "value", "month_start")
        .agg(
            *exprs("count(*) AS copies", "count_if(month_start IS NULL) AS in_baseline")
        )
    )
    counts = range_partition(counts, ["feature", "value"])
    slice_month_key = ["feature", SLICE_COLUMN, "month_start"]

    # Baseline rows have a null month, so they sort before the monthly rows with the same value.
    pooled_window = over(
        ["feature", SLICE_COLUMN], ["value", "month_start"], CUMULATIVE_FRAME
    )
    cumulative_counts = (
        counts.selectExpr(
            "*",
            f"sum(in_baseline) {pooled_window} AS baseline_to",
            f"last(if(month_start IS NULL, struct(value, copies), NULL), true) {pooled_window} AS near",
        )
        .filter("month_start IS NOT NULL")
        .selectExpr(
            "*",
            f"sum(copies) {over(slice_month_key, ['value'], CUMULATIVE_FRAME)} AS month_to",
        )
    )

    def cdf_distance_sql(baseline_count: str, month_count: str) -> str:
        baseline_cdf = f"(baseline_before + {baseline_count}) / baseline_rows"
        return f"abs({baseline_cdf} - (month_before + {month_count}) / month_rows)"

    distance_at_value = cdf_distance_sql("baseline_to", "month_to")
    distance_below_value = cdf_distance_sql(
        "baseline_to - if(near.value = value, near.copies, 0)", "month_to - copies"
    )
    summary_cols = ("baseline_rows", "month_rows", "baseline_mean", "month_mean")
    return (
        cumulative_counts.join(_compute_slice_totals(counts), slice_month_key)
        .groupBy("feature", "month_start", *summary_cols)
        .agg(
            *exprs(
                f"max(greatest({distance_at_value}, {distance_below_value})) AS ks_distance"
            )
        )
    )


def _compute_slice_totals(counts: DataFrame) -> DataFrame:
    """Return preceding-slice counts and overall counts and means per feature, slice and month."""
    feature_key = ["feature"]
    month_key = ["feature", "month_start"]
    preceding_frame = "RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    sums = (
        "sum(copies) AS size",
        "sum(in_baseline) AS base",
        "sum(value * copies) AS total",
    )
    return (
        counts.groupBy(*month_key, SLICE_COLUMN)
        .agg(*exprs(*sums))
        .selectExpr(
            *month_key,
            SLICE_COLUMN,
            f"coalesce(sum(base) {over(feature_key, [SLICE_COLUMN], preceding_frame)}, 0) AS baseline_before",
            f"coalesce(sum(size) {over(month_key, [SLICE_COLUMN], preceding_frame)}, 0) AS month_before",
            f"sum(base) {over(feature_key)} AS baseline_rows",
            f"sum(size) {over(month_key)} AS month_rows",
            f"sum(if(base > 0, total, 0)) {over(feature_key)} AS baseline_sum",
            f"sum(total) {over(month_key)} AS month_sum",
        )
        .filter("baseline_rows > 0")
        .selectExpr(
            "*",
            *(
                f"{prefix}_sum / {prefix}_rows AS {prefix}_mean"
                for prefix in ("baseline", "month")
            ),
        )
    )


def feature_rank_correlation(metrics: DataFrame) -> DataFrame:
    """Compute each feature's Spearman correlation with the future return, across funds per date.

    Only rows that needed no look-ahead are included. Skewed dates, with too many funds for one
    task, are ranked using range partitions.
    """
    ranks = apply_with_skew_split(
        training_rows(metrics, lookahead=False).select("date", *VARIABLES),
        heavy_key_test(metrics, ["date"]),
        light=_rank_with_window,
        heavy=_rank_with_range_partitions,
    )
    moments = ranks.groupBy("date", "feature").agg(
        *exprs(
            "count(*) AS fund_count",
            "covar_pop(feature_rank, return_rank) AS covariance",
            *(
                f"CASE WHEN min({rank}) < max({rank}) THEN var_pop({rank}) END AS {rank}"
                for rank in ("feature_rank", "return_rank")
            ),
        )
    )
    spearman = snap_to_zero(correlation("covariance", "feature_rank", "return_rank"))
    return moments.filter(f"fund_count >= {MIN_RANKED_FUNDS}").selectExpr(
        "date", "feature", "fund_count", f"{spearman} AS rank_correlation"
    )


def _rank_with_window(rows: DataFrame) -> DataFrame:
    def average_rank_sql(group_cols: Sequence[str], value_col: str) -> str:
        window = over(group_cols, [value_col])
        return f"(rank() {window} + count(*) {window}) / 2"

    return (
        rows.selectExpr(
            "*", f"{average_rank_sql(['date'], 'future_return')} AS return_rank"
        )
        .selectExpr("date", "return_rank", _unpivot_sql(FEATURES, "feature", "value"))
        .selectExpr(
            "*", f"{average_rank_sql(['date', 'feature'], 'value')} AS feature_rank"
        )
        .drop("value")
    )


def _rank_with_range_partitions(rows: DataFrame) -> DataFrame:
    def with_average_rank(
        rows: DataFrame, group_cols: Sequence[str], value_col: str, rank_col: str
    ) -> DataFrame:
        tie_key = [*group_cols, value_col]
        value_counts = range_partition(
            rows.groupBy(*tie_key).agg(*exprs("count(*) AS copies")), tie_key
        )
        ranks = with_running_totals(
            value_counts, group_cols, [value_col], last_rank="copies"
        )
        return skew_aware_join(
            rows,
            ranks.selectExpr(*tie_key, f"last_rank - (copies - 1) / 2 AS {rank_col}"),
            tie_key,
        )

    unpivoted = with_average_rank(
        rows, ["date"], "future_return", "return_rank"
    ).selectExpr("date", "return_rank", _unpivot_sql(FEATURES, "feature", "value"))
    return with_average_rank(
        unpivoted, ["date", "feature"], "value", "feature_rank"
    ).drop("value")
