"""Point-in-time prices, as known before late-arriving bars and corrections.

An audit is a row of ``fund_symbol, week_start, known_at``. It covers the fund's bars dated up to
``week_start``, each in the latest version fetched at or before ``known_at``.
"""

from datetime import datetime

from pyspark.sql import DataFrame

from fundgauge.functions.numbers import finite_or_null, relative_change
from fundgauge.functions.sql import CUMULATIVE_FRAME, exprs, literal, over
from fundgauge.operators.bars import DELIVERY_ORDER, clean_deliveries
from fundgauge.operators.indicators import (
    LOOKBACK_BARS,
    STANDARD_INDICATORS,
    to_metric_rows,
    with_indicators,
)
from fundgauge.operators.series import (
    DATE_WINDOW,
    CUMULATIVE_WINDOW,
    as_of_join,
    estimate_history_partitions,
)
from fundgauge.operators.skew import skew_aware_join, get_latest_per_key
from fundgauge.operators.validation import filter_valid_rows, validate_metrics
from fundgauge.schemas import BAR_KEY, INDICATORS, RATING_KEY
from fundgauge.session import materialize, get_shuffle_partitions

_VERSION_WINDOW = over(BAR_KEY, ["known_from"])


def build_audits(recommendations: DataFrame) -> DataFrame:
    """Return one audit per rated fund and run date, as of its latest rating time."""
    rated = recommendations.filter("fund_symbol IS NOT NULL")
    return rated.groupBy(*RATING_KEY).agg(*exprs("max(created_at) AS known_at"))


def build_bar_versions(deliveries: DataFrame, audits: DataFrame) -> DataFrame:
    """Return the bar versions visible to any audit: key, ``close`` and validity interval.

    Deliveries between two audit times are deduplicated to the latest one, so a bar has no more
    versions than its fund has audits, however often it was fetched. The range join is bucketed by
    month: a delivery is only compared with the audit intervals that overlap its fetch month.
    """
    first_audit_time = literal(
        audits.selectExpr("min(known_at)").first()[0] or datetime.min
    )
    months = f"sequence({_month_index_sql(f'coalesce(audit_before, {first_audit_time})')}, {_month_index_sql('known_from')})"
    audit_intervals = audits.selectExpr(
        "fund_symbol",
        f"lag(known_at) {over(['fund_symbol'], ['known_at'])} AS audit_before",
        "known_at AS known_from",
    ).selectExpr("*", f"explode({months}) AS month")
    bucketed_deliveries = clean_deliveries(deliveries).selectExpr(
        "*", f"{_month_index_sql(f'greatest(fetched_at, {first_audit_time})')} AS month"
    )
    matched = (
        skew_aware_join(bucketed_deliveries, audit_intervals, ["fund_symbol", "month"])
        .filter(
            "fetched_at <= known_from AND (audit_before IS NULL OR fetched_at > audit_before)"
        )
        .selectExpr(*BAR_KEY, "month", "known_from", "close", *DELIVERY_ORDER)
    )
    # Deduplicate within the join's partitions first, so that each fund's rows fit in one task.
    latest_per_month = get_latest_per_key(
        matched, ["fund_symbol", "month", "date", "known_from"], DELIVERY_ORDER
    )
    histories = latest_per_month.drop("month").repartition(
        estimate_history_partitions(deliveries), "fund_symbol"
    )
    is_unchanged = (
        f"lag(struct(close)) {_VERSION_WINDOW} <=> struct(close) AS unchanged"
    )
    return materialize(
        get_latest_per_key(histories, [*BAR_KEY, "known_from"], DELIVERY_ORDER)
        .selectExpr(*BAR_KEY, "close", "known_from", is_unchanged)
        .filter("NOT unchanged")
        .selectExpr(
            "* EXCEPT (unchanged)", f"lead(known_from) {_VERSION_WINDOW} AS known_until"
        )
    )


def _month_index_sql(time_expr: str) -> str:
    return f"(year({time_expr}) * 12 + month({time_expr}))"


def compute_point_in_time_metrics(
    deliveries: DataFrame, audits: DataFrame
) -> DataFrame:
    """Compute each audit's bar count, last price, weekly return and 50-bar moving average."""
    week_bars = STANDARD_INDICATORS["returns_1w"].bars
    sma_bars = STANDARD_INDICATORS["sma_50"].bars
    snapshots = audits.selectExpr("*", "week_start AS since", "week_start AS until")
    audit_cols = [name for name in audits.columns if name != "fund_symbol"]
    latest_close_template = "get(array_compact(slice(closes, {} + 1, size(closes))), 0)"
    close_sum = (
        f"aggregate(slice(closes, 1, {sma_bars}), 0D, (total, close) -> total + close)"
    )
    collect_bars = "collect_list(struct(date, close)) FILTER (WHERE date IS NOT NULL)"
    collect_months = "collect_list(struct(month, closes))"
    # Collect each month's closes within the join's partitions to avoid shuffling audit-bar pairs.
    return (
        _join_visible_bars(build_bar_versions(deliveries, audits), snapshots, sma_bars)
        .groupBy("fund_symbol", "month", *audit_cols, "skipped_bars")
        .agg(
            *exprs(
                "max(date) AS date",
                f"sort_array({collect_bars}, false).close AS closes",
            )
        )
        .groupBy(*audits.columns)
        .agg(
            *exprs(
                "coalesce(max(skipped_bars), 0) + sum(size(closes)) AS known_bars",
                "max(date) AS last_date",
                f"flatten(sort_array({collect_months}, false).closes) AS closes",
            )
        )
        .selectExpr(
            "* EXCEPT (closes)",
            f"{latest_close_template.format(0)} AS last_close",
            f"{latest_close_template.format(week_bars)} AS week_before",
            f"CASE WHEN size(closes) >= {sma_bars} THEN {close_sum} / {sma_bars} END AS mean_close",
        )
        .selectExpr(
            "* EXCEPT (week_before, mean_close)",
            f"{relative_change('last_close', 'week_before')} AS returns_1w",
            f"{finite_or_null('mean_close')} AS sma_50",
        )
    )


def _join_visible_bars(
    versions: DataFrame, snapshots: DataFrame, lookback_bars: int
) -> DataFrame:
    """Join each snapshot to the bars known at its ``known_at``, dated ``since`` to ``until``.

    At least ``lookback_bars`` earlier bars are included, extending back to one with a close, and
    ``skipped_bars`` counts the older ones. A snapshot without bars keeps one row. The join key is
    fund and month, so no snapshot is compared with its fund's full history.
    """
    position = f"struct(date, row_number() {DATE_WINDOW} - 1 AS skipped_bars)"
    priced_position = "if(always_priced OR place.skipped_bars = 0, place, NULL)"
    lookback_starts = materialize(
        versions.repartition(
            get_shuffle_partitions(versions.sparkSession), "fund_symbol"
        )
        .groupBy(*BAR_KEY)
        .agg(
            *exprs(
                "min(known_from) AS first_known",
                "every(close IS NOT NULL) AS always_priced",
            )
        )
        .selectExpr(
            "*",
            f"{position} AS place",
            f"max(first_known) {CUMULATIVE_WINDOW} AS gapless_from",
        )
        .selectExpr("*", f"last({priced_position}, true) {CUMULATIVE_WINDOW} AS priced")
        .selectExpr(
            "fund_symbol",
            # Nulls sort first, so every snapshot matches at least the fund's first bar.
            *(
                f"if(place.skipped_bars > 0, {c}, NULL) AS {c}"
                for c in ("date", "gapless_from")
            ),
            f"coalesce(lag(priced, {lookback_bars}) {DATE_WINDOW}, first(place) {CUMULATIVE_WINDOW}) AS context",
        )
    )
    # The lookback is counted from the last bar up to which the snapshot has no missing bars.
    by_date = lookback_starts.selectExpr(*BAR_KEY, "context AS by_date")
    by_time = lookback_starts.groupBy(
        "fund_symbol", *exprs("gapless_from AS date")
    ).agg(*exprs("max(context) AS by_time"))
    months = f"sequence({_month_index_sql('least(context.date, until)')}, {_month_index_sql('until')})"
    snapshot_months = (
        as_of_join(as_of_join(snapshots, by_date, on="since"), by_time, on="known_at")
        .selectExpr(*snapshots.columns, "least(by_date, by_time) AS context")
        .selectExpr("*", f"explode_outer({months}) AS month")
    )
    bars = versions.selectExpr(
        "fund_symbol AS bar_symbol",
        f"{_month_index_sql('date')} AS bar_month",
        "* EXCEPT (fund_symbol)",
    )
    join_conditions = exprs(
        "bar_symbol = fund_symbol AND bar_month = month AND date BETWEEN context.date AND until",
        "known_from <= known_at AND (known_until IS NULL OR known_until > known_at)",
    )
    return snapshot_months.join(bars, join_conditions, "left").selectExpr(
        *snapshots.columns, "month", "context.skipped_bars", "date", "close"
    )


def compute_metric_revisions(deliveries: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the metric rows that a series of collection runs would store, with validity ranges.

    ``runs`` are audits with a ``run_no`` that increases with time and the ``period_start`` from
    which they store metrics. A row is valid from run ``stored_from`` (inclusive) to run
    ``stored_until`` (exclusive), which is null if no later run overwrites it.

    As long as bars are only appended, a fund's runs see prefixes of the same history, called a
    vintage, whose indicators are computed once. A late or corrected bar starts a new vintage,
    which is computed from that bar onwards.
    """
    versions = build_bar_versions(deliveries, runs)
    runs = materialize(_assign_vintages(runs, versions))
    snapshots = runs.groupBy("fund_symbol", "vintage").agg(
        *exprs(
            "max(known_at) AS known_at",
            "min(first_date) AS since",
            "max(last_date) AS until",
        )
    )
    bars = _join_visible_bars(versions, snapshots, LOOKBACK_BARS).filter(
        "date IS NOT NULL"
    )
    # Alias the vintage as the fund symbol so that the per-fund operators run per vintage.
    bars = bars.selectExpr("vintage AS fund_symbol", "date", "close", "since")
    metrics = filter_valid_rows(
        validate_metrics(to_metric_rows(with_indicators(bars, start="since")))
    )
    write_ranges = runs.selectExpr(
        "vintage AS fund_symbol",
        "first_date AS date",
        "struct(fund_symbol, run_no, last_date) AS writer",
    )
    next_write = f"lead(stored_from) {over(BAR_KEY, ['stored_from'])}"
    return (
        as_of_join(metrics, write_ranges, on="date")
        .filter("date <= writer.last_date")
        .selectExpr(
            "writer.fund_symbol",
            "date",
            "close_price",
            *INDICATORS,
            "writer.run_no AS stored_from",
        )
        .selectExpr("*", f"{next_write} AS stored_until")
    )


def _assign_vintages(runs: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the runs that store new data, with their ``vintage`` and that data's date range."""
    arrivals = versions.groupBy("fund_symbol", *exprs("known_from AS known_at")).agg(
        *exprs("min(date) AS oldest", "max(date) AS newest")
    )
    run_window, cumulative_run_window = (
        over(["fund_symbol"], ["run_no"], frame) for frame in ("", CUMULATIVE_FRAME)
    )
    is_in_order = f"week_start >= lag(week_start) {run_window}"
    return (
        runs.join(arrivals, ["fund_symbol", "known_at"], "left")
        .selectExpr("*", f"max(newest) {cumulative_run_window} AS known_through")
        .filter("known_through IS NOT NULL")
        .selectExpr("*", "least(week_start, known_through) AS last_date")
        .selectExpr(
            "*",
            f"if({is_in_order}, lag(last_date) {run_window} + 1, NULL) AS next_date",
        )
        .selectExpr(
            "*",
            f"count_if(next_date IS NULL OR oldest < next_date) {cumulative_run_window} AS number",
        )
        .selectExpr(
            *runs.columns,
            "concat(fund_symbol, '#', number) AS vintage",
            "greatest(period_start, if(oldest < next_date, oldest, next_date)) AS first_date",
            "last_date",
        )
        .filter("first_date <= last_date")
    )
