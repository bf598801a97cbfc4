"""Streaming jobs for price deliveries, price files and feed responses."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import window

from fundgauge.functions.dates import monday_of
from fundgauge.functions.sql import exprs
from fundgauge.operators.bars import (
    DELIVERY_ORDER,
    HAS_KEY,
    aggregate_weekly_bars,
    deduplicate_deliveries,
)
from fundgauge.operators.validation import get_rejected_deliveries
from fundgauge.session import cached, run_in_parallel
from fundgauge.sources.feed import IS_EMPTY_RESPONSE, IS_FAILED_RESPONSE
from fundgauge.sources.price_files import (
    BAD,
    GOOD,
    SKIPPED,
    parse_price_lines,
    rejected_lines,
)
from fundgauge.store import tables
from fundgauge.store.store import Store
from fundgauge.store.table import IdempotencyKey, Table
from fundgauge.streaming.runner import StreamJob, read_rows_by_keys

HEALTH_WINDOW = "24 hours"
HEALTH_SLIDE = "6 hours"

_WEEK_START_EXPR = f"{monday_of('date')} AS week_monday"

# Maps each ledger column to its aggregate function and per-line input expression.
_LEDGER_AGGREGATES = {
    "skipped_lines": ("sum", f"bigint({SKIPPED})"),
    "good_lines": ("sum", f"bigint({GOOD})"),
    "bad_lines": ("sum", f"bigint({BAD})"),
    "first_bad_line": ("min", f"CASE WHEN {BAD} THEN line_no END"),
    "first_date": ("min", "date"),
    "last_date": ("max", "date"),
}

# Maps each window counter to its per-response increment.
_HEALTH_COUNTERS = {
    "fetches": "1L",
    "failed_fetches": f"bigint({IS_FAILED_RESPONSE})",
    "empty_fetches": f"bigint({IS_EMPTY_RESPONSE})",
    "delivered_bars": f"if({IS_FAILED_RESPONSE} OR bars IS NULL, 0L, size(bars))",
}


def settle_bars(store: Store, deliveries: DataFrame) -> StreamJob:
    """Build a job that keeps the latest delivery per fund and date, whatever the arrival order."""

    def process_batch(batch_df: DataFrame, once: IdempotencyKey) -> None:
        bars_table = store.table(tables.SETTLED_BARS)
        run_in_parallel(
            store.spark,
            partial(
                bars_table.upsert,
                deduplicate_deliveries(batch_df),
                newer_by=DELIVERY_ORDER,
                once=once,
            ),
            partial(
                store.quarantine, "price_bars", get_rejected_deliveries(batch_df), once
            ),
        )

    return StreamJob(store, "settle_bars", deliveries, process_batch)


def roll_up_weeks(store: Store, deliveries: DataFrame) -> StreamJob:
    """Build a job that re-aggregates a fund's weekly bar whenever one of its daily bars arrives."""

    def process_batch(batch_df: DataFrame, once: IdempotencyKey) -> None:
        daily_table = store.table(tables.BARS_FOR_WEEKS)
        daily_table.upsert(
            deduplicate_deliveries(batch_df), newer_by=DELIVERY_ORDER, once=once
        )
        affected_weeks_df = (
            batch_df.filter(HAS_KEY)
            .selectExpr("fund_symbol", _WEEK_START_EXPR)
            .distinct()
        )
        with cached(affected_weeks_df) as weeks_df, cached(
            aggregate_weekly_bars(_read_daily_bars_for_weeks(daily_table, weeks_df))
        ) as weekly_df:
            store.table(tables.WEEKLY_BARS).upsert(weekly_df, once=once)

    return StreamJob(store, "roll_up_weeks", deliveries, process_batch)


def _read_daily_bars_for_weeks(daily_table: Table, weeks_df: DataFrame) -> DataFrame:
    # A week can span two quarter partitions, so look up both its first and last day.
    week_bounds_df = weeks_df.selectExpr(
        "*", "explode(array(week_monday, week_monday + 6)) AS date"
    )
    return (
        daily_table.read_near(week_bounds_df)
        .selectExpr("*", _WEEK_START_EXPR)
        .join(weeks_df, weeks_df.columns, "left_semi")
    )


def ingest_price_files(store: Store, lines: DataFrame) -> StreamJob:
    """Build a job that stores valid lines as bars and quarantines invalid ones.

    Line counts and date ranges for each file are tracked in the ledger table.
    """

    def update_ledger(parsed_df: DataFrame, once: IdempotencyKey) -> None:
        ledger_table = store.table(tables.FILE_LEDGER)
        existing_df = read_rows_by_keys(
            ledger_table, parsed_df.select("file_name").distinct()
        )
        file_stats_df = (
            parsed_df.selectExpr(
                "file_name",
                *(
                    f"{expr} AS {name}"
                    for name, (_, expr) in _LEDGER_AGGREGATES.items()
                ),
            )
            .unionByName(existing_df)
            .groupBy("file_name")
            .agg(
                *exprs(
                    *(
                        f"{agg_fn}({name}) AS {name}"
                        for name, (agg_fn, _) in _LEDGER_AGGREGATES.items()
                    )
                )
            )
        )
        ledger_table.upsert(file_stats_df, once=once)

    def process_batch(parsed_df: DataFrame, once: IdempotencyKey) -> None:
        run_in_parallel(
            store.spark,
            partial(store.table(tables.FILE_BARS).append, parsed_df.filter(GOOD), once),
            partial(store.quarantine, "price_lines", rejected_lines(parsed_df), once),
            partial(update_ledger, parsed_df, once),
        )

    return StreamJob(
        store, "ingest_price_files", parse_price_lines(lines), process_batch
    )


def watch_feed(store: Store, fetches: DataFrame) -> StreamJob:
    """Build a job that counts failed and empty responses in sliding one-day windows.

    The counts and each window's failed funds are stored in date-partitioned tables. The query is
    stateless and accepts arbitrarily late responses.
    """
    window_cols = ["window_start", "day"]

    def process_batch(batch_df: DataFrame, once: IdempotencyKey) -> None:
        health_table = store.table(tables.FETCH_HEALTH)
        failures_table = store.table(tables.FAILED_FUNDS)
        failed_df = batch_df.filter("failed_fetches = 1 AND fund_symbol IS NOT NULL")
        failures_table.upsert(
            failed_df.select(*window_cols, "fund_symbol").distinct(), once=once
        )
        with cached(batch_df.select(*window_cols).distinct()) as windows_df:
            date_range = windows_df.selectExpr("min(day)", "max(day)").first()
            if date_range[0] is None:
                return
            existing_df, failed_funds_df = (
                table.read_between(*date_range).join(
                    windows_df, window_cols, "left_semi"
                )
                for table in (health_table, failures_table)
            )
            sum_exprs = (
                f"coalesce(sum({c}), 0) AS {c}"
                for c in (*_HEALTH_COUNTERS, "failed_funds")
            )
            counts_df = (
                batch_df.drop("fund_symbol")
                .unionByName(existing_df.drop("failed_funds"))
                .unionByName(
                    failed_funds_df.selectExpr(*window_cols, "1L AS failed_funds"), True
                )
                .groupBy(*window_cols)
                .agg(*exprs(*sum_exprs))
            )
            health_table.upsert(counts_df, once=once)

    windowed_df = fetches.withColumn(
        "span", window("fetched_at", HEALTH_WINDOW, HEALTH_SLIDE)
    )
    increments_df = windowed_df.selectExpr(
        "span.start AS window_start",
        "date(span.start) AS day",
        "fund_symbol",
        *(f"{expr} AS {name}" for name, expr in _HEALTH_COUNTERS.items()),
    )
    return StreamJob(store, "watch_feed", increments_df, process_batch)


def read_feed_health(store: Store) -> DataFrame:
    """Read the counts written by :func:`watch_feed` for every window with at least one response."""
    return store.read(tables.FETCH_HEALTH).drop("day")
