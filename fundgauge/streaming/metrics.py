"""Streaming jobs that incrementally update metrics and their labels."""

from functools import partial

from pyspark.sql import DataFrame

from fundgauge.functions.ratings import HORIZON_BARS
from fundgauge.functions.sql import literal
from fundgauge.operators.bars import (
    DELIVERY_ORDER,
    filter_to_catalog,
    upsert_changed_histories,
    deduplicate_deliveries,
)
from fundgauge.operators.features import label_metrics
from fundgauge.operators.indicators import LOOKBACK_BARS, with_indicators
from fundgauge.operators.series import FULL_HISTORY_WINDOW, estimate_history_partitions
from fundgauge.operators.skew import get_latest_per_key
from fundgauge.operators.validation import (
    filter_valid_rows,
    validate_metric_updates,
    validate_metrics,
    origin_sql,
    rejected,
)
from fundgauge.plans.collection import UPDATE_ORDER
from fundgauge.schemas import BAR_KEY
from fundgauge.session import cached, run_in_parallel
from fundgauge.store import tables
from fundgauge.store.store import Store, utc_now
from fundgauge.store.table import IdempotencyKey, Table
from fundgauge.streaming.history import HistoryTable
from fundgauge.streaming.runner import StreamJob, get_earliest_changes


def _with_created_at(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", f"{literal(utc_now())} AS created_at")


def collect_continuously(store: Store, deliveries: DataFrame) -> StreamJob:
    """Build a job that updates catalogued funds' indicators from new, late and corrected bars.

    Each fund is recomputed from its first changed bar onward, reading only the stored bars that
    its windows need. A stored row is deleted if it no longer has a weekly return or no longer fits
    the column types, and a row that fits after a correction is removed from quarantine. The stream
    must carry each fund's full price history, and bars are ignored unless their fund is in the
    catalog when they arrive.
    """

    def write_metrics(histories_df: DataFrame, once: IdempotencyKey) -> None:
        metrics_df = with_indicators(histories_df, start="changed_from").selectExpr(
            "* EXCEPT (close, change_type, changed_from)",
            "close AS close_price",
            "returns_1w IS NULL AS warming_up",
        )
        upsert_metrics = partial(store.table(tables.FUND_METRICS).upsert, in_place=True)
        quarantine_table = store.table(tables.quarantine_of("fund_metrics"))
        delete_metric_when = "warming_up OR reason IS NOT NULL"
        unquarantine_when = "warming_up OR reason IS NULL"
        with cached(validate_metrics(metrics_df)) as validated_df:
            quarantine_updates_df = validated_df.selectExpr(
                "* EXCEPT (origin)", f"{origin_sql(BAR_KEY)} AS origin"
            )
            run_in_parallel(
                store.spark,
                partial(
                    upsert_metrics,
                    _with_created_at(validated_df),
                    delete_when=delete_metric_when,
                    once=once,
                ),
                partial(
                    quarantine_table.upsert,
                    quarantine_updates_df,
                    delete_when=unquarantine_when,
                    once=once,
                ),
            )

    def process_batch(batch_df: DataFrame, once: IdempotencyKey) -> None:
        specs = (tables.BARS_FOR_METRICS, tables.BARS_FOR_METRICS_COUNTS)
        bar_history = HistoryTable(
            *map(store.table, specs), has_price="close IS NOT NULL"
        )
        with (
            cached(
                filter_to_catalog(
                    deduplicate_deliveries(batch_df), store.read(tables.FUNDS)
                )
            ) as incoming_df,
            cached(
                bar_history.with_context(
                    get_earliest_changes(incoming_df), LOOKBACK_BARS
                )
            ) as ranges_df,
        ):
            existing_df = bar_history.rows.read_since(ranges_df)
            histories_df = upsert_changed_histories(
                existing_df,
                incoming_df,
                DELIVERY_ORDER,
                estimate_history_partitions(batch_df),
            )
            write_metrics(histories_df, once)
            # Commit the bars last, so a replay after a partial failure detects the same changes.
            bar_history.upsert(incoming_df, DELIVERY_ORDER, once)

    return StreamJob(store, "collect_continuously", deliveries, process_batch)


def upsert_metric_records(store: Store, updates: DataFrame) -> StreamJob:
    """Build a job that validates each metric record and upserts the latest sent for each key."""

    def upsert_latest(valid_df: DataFrame, once: IdempotencyKey) -> None:
        sources_table = store.table(tables.METRIC_SOURCES)
        latest_df = get_latest_per_key(valid_df, BAR_KEY, UPDATE_ORDER)
        sources_table.upsert(latest_df, newer_by=UPDATE_ORDER, once=once)
        accepted_df = latest_df.join(
            sources_table.read_near(valid_df), [*BAR_KEY, "update_id"], "left_semi"
        )
        store.table(tables.FUND_METRICS).upsert(
            _with_created_at(accepted_df), once=once
        )

    def process_batch(batch_df: DataFrame, once: IdempotencyKey) -> None:
        with cached(
            validate_metric_updates(batch_df, store.read(tables.FUNDS))
        ) as validated_df:
            run_in_parallel(
                store.spark,
                partial(upsert_latest, filter_valid_rows(validated_df), once),
                partial(
                    store.quarantine, "metric_updates", rejected(validated_df), once
                ),
            )

    return StreamJob(store, "upsert_metric_records", updates, process_batch)


def read_metrics_with_sources(store: Store) -> DataFrame:
    """Read the stored metrics with the ``update_id`` of each row's last streamed update, if any."""
    sources_df = store.read(tables.METRIC_SOURCES).drop("sent_at")
    return (
        store.read(tables.FUND_METRICS)
        .drop("created_at")
        .join(sources_df, list(BAR_KEY), "left")
    )


def maintain_labels(store: Store, metrics: DataFrame) -> StreamJob:
    """Build a job that labels each metric row once five later rows are available.

    Labels affected by a late row are recomputed.
    """

    def process_batch(batch_df: DataFrame, once: IdempotencyKey) -> None:
        specs = (tables.LABEL_PRICES, tables.LABEL_PRICES_COUNTS)
        price_history = HistoryTable(
            *map(store.table, specs), has_price="close_price IS NOT NULL"
        )
        ranges_df = price_history.with_context(
            get_earliest_changes(batch_df), HORIZON_BARS
        )
        price_history.upsert(
            get_latest_per_key(batch_df, BAR_KEY, ["created_at"]), ("created_at",), once
        )
        with (
            cached(ranges_df),
            cached(
                _recompute_affected_labels(price_history.rows, ranges_df)
            ) as labels_df,
        ):
            store.table(tables.LABELS).upsert(
                labels_df, delete_when="label IS NULL", once=once
            )

    prices_df = metrics.selectExpr(*tables.LABEL_PRICES.schema.names)
    return StreamJob(store, "maintain_labels", prices_df, process_batch)


def _recompute_affected_labels(prices_table: Table, ranges_df: DataFrame) -> DataFrame:
    """Recompute the labels whose exit date is on or after their fund's first changed date.

    A fund's first price is backward-filled, so all rows are affected if none precedes the change.
    """
    has_prior_price = (
        f"any(close_price IS NOT NULL AND date < changed_from) {FULL_HISTORY_WINDOW}"
    )
    history_df = (
        prices_table.read_since(ranges_df)
        .join(ranges_df, "fund_symbol")
        .selectExpr("*", f"{has_prior_price} AS priced_before")
    )
    return label_metrics(history_df, "changed_from", "priced_before").filter(
        "exit_date >= changed_from OR NOT priced_before"
    )
