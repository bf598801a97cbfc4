"""Streaming jobs that score records, track current ratings and compute rating outcomes."""

from functools import partial

from pyspark.sql import DataFrame

from fundgauge.functions.numbers import is_finite, safe_divide
from fundgauge.functions.ratings import HORIZON_BARS
from fundgauge.functions.sql import exprs
from fundgauge.model.forest import RatingModel, score_rows
from fundgauge.operators.bars import DELIVERY_ORDER, deduplicate_deliveries
from fundgauge.operators.features import ROW_FEATURE_EXPRS
from fundgauge.operators.outcomes import (
    MAX_ENTRY_AGE_DAYS,
    IS_TRADABLE,
    compute_rating_outcomes,
)
from fundgauge.operators.ratings import (
    RERUN_ORDER,
    get_current_ratings,
    settled_ratings,
)
from fundgauge.operators.skew import get_latest_per_key
from fundgauge.operators.validation import (
    METRIC_KEY_RULES,
    filter_valid_rows,
    validate_rows,
    rejected,
    with_fund_name,
)
from fundgauge.schemas import BAR_KEY, INDICATORS, RATING_KEY, TREND_RATIOS
from fundgauge.session import cached, run_in_parallel
from fundgauge.store import tables
from fundgauge.store.store import Store
from fundgauge.store.table import IdempotencyKey
from fundgauge.streaming.history import HistoryTable
from fundgauge.streaming.runner import StreamJob, read_rows_by_keys

# Changes after an outcome's exit date (or week_start, if it has no entry bar) cannot affect it.
_IS_AFFECTED_BY_CHANGE = (
    "(if(entry_date IS NULL, week_start, exit_date) < changed_from) IS NOT TRUE"
)

_REQUIRED_SCORING_EXPRS = (
    "close_price",
    *INDICATORS,
    *(safe_divide(*operands) for operands in TREND_RATIOS.values()),
)
_SCORING_RULES = {
    **METRIC_KEY_RULES,
    "incomplete_features": " OR ".join(
        f"{is_finite(expr)} IS NOT TRUE" for expr in _REQUIRED_SCORING_EXPRS
    ),
}


def serve_current_ratings(store: Store, recommendations: DataFrame) -> StreamJob:
    """Build a job that maintains each fund's current rating and its latest change.

    The only state is the two most recent ratings per fund.
    """

    def process_batch(batch_df: DataFrame, once: IdempotencyKey) -> None:
        table = store.table(tables.CURRENT_RATINGS)
        incoming_df = settled_ratings(batch_df)
        existing_df = read_rows_by_keys(
            table, incoming_df.select("fund_symbol").distinct()
        )
        combined_df = incoming_df.unionByName(
            existing_df.selectExpr("fund_symbol", "inline(newest_two)")
        )
        with cached(
            get_current_ratings(
                get_latest_per_key(combined_df, RATING_KEY, RERUN_ORDER)
            )
        ) as current_df:
            table.upsert(current_df, once=once)

    return StreamJob(store, "serve_current_ratings", recommendations, process_batch)


def settle_outcomes(
    store: Store, recommendations: DataFrame, deliveries: DataFrame
) -> StreamJob:
    """Build a job that computes outcomes from ratings and prices arriving in either order.

    Later data can update or delete an outcome. A stream-stream join cannot retract rows, so both
    streams are unioned into one query that stores them and recomputes the affected outcomes.
    """
    events_df = recommendations.selectExpr(
        "fund_symbol", "struct(*) AS rating"
    ).unionByName(
        deliveries.selectExpr("fund_symbol", "struct(*) AS delivery"),
        allowMissingColumns=True,
    )

    def process_batch(batch_df: DataFrame, once: IdempotencyKey) -> None:
        ratings_table = store.table(tables.SETTLED_RATINGS)
        specs = (tables.BARS_FOR_OUTCOMES, tables.BARS_FOR_OUTCOMES_COUNTS)
        bar_history = HistoryTable(
            *map(store.table, specs), has_price=IS_TRADABLE, is_bar=IS_TRADABLE
        )
        new_ratings_df = settled_ratings(batch_df.selectExpr("rating.*"))
        new_bars_df = deduplicate_deliveries(batch_df.selectExpr("delivery.*"))
        ranges_df = _find_affected_ranges(batch_df, bar_history)
        run_in_parallel(
            store.spark,
            partial(
                ratings_table.upsert, new_ratings_df, newer_by=RERUN_ORDER, once=once
            ),
            partial(
                bar_history.upsert, new_bars_df, newer_by=DELIVERY_ORDER, once=once
            ),
        )
        with cached(ranges_df):
            outcomes_df = compute_rating_outcomes(
                ratings_table.read_since(ranges_df),
                bar_history.rows.read_since(ranges_df),
            )
            with cached(
                outcomes_df.join(ranges_df, "fund_symbol").filter(
                    _IS_AFFECTED_BY_CHANGE
                )
            ) as affected_df:
                is_pending = "realized_return IS NULL"
                store.table(tables.OUTCOMES).upsert(
                    affected_df, delete_when=is_pending, once=once
                )

    return StreamJob(store, "settle_outcomes", events_df, process_batch)


def _find_affected_ranges(batch_df: DataFrame, bar_history: HistoryTable) -> DataFrame:
    """Return each fund's earliest changed date and the date ``since`` which to recompute outcomes.

    A bar affects ratings entered up to five bars earlier; a rating looks back only to its entry bar.
    """
    min_dates_df = batch_df.groupBy("fund_symbol").agg(
        *exprs(
            "min(delivery.date) AS changed_from", "min(rating.week_start) AS rated_from"
        )
    )
    return bar_history.with_context(min_dates_df, HORIZON_BARS).selectExpr(
        "fund_symbol",
        "least(changed_from, rated_from) AS changed_from",
        f"least(since, rated_from - {MAX_ENTRY_AGE_DAYS}) AS since",
    )


def score_metric_records(
    store: Store, updates: DataFrame, model: RatingModel | None
) -> StreamJob:
    """Build a job that scores each metric record independently and quarantines incomplete ones."""

    def process_batch(batch_df: DataFrame, once: IdempotencyKey) -> None:
        records_df = with_fund_name(batch_df, store.read(tables.FUNDS))
        validated_df = validate_rows(records_df, ["update_id"], _SCORING_RULES)
        features_df = filter_valid_rows(validated_df).selectExpr(
            "update_id", *BAR_KEY, "close_price AS current_price", *ROW_FEATURE_EXPRS
        )
        run_in_parallel(
            store.spark,
            partial(
                store.table(tables.LIVE_RATINGS).append,
                score_rows(model, features_df),
                once,
            ),
            partial(
                store.quarantine, "unscorable_records", rejected(validated_df), once
            ),
        )

    return StreamJob(store, "score_metric_records", updates, process_batch)
