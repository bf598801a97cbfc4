"""Clean and deduplicate raw price deliveries into one bar per fund and date."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from fundgauge.functions.dates import DEFAULT_PERIOD, in_period, monday_of
from fundgauge.functions.numbers import finite_or_null
from fundgauge.functions.sql import exprs
from fundgauge.operators.series import FULL_HISTORY_WINDOW, estimate_history_partitions
from fundgauge.operators.skew import heavy_key_test, get_latest_per_key
from fundgauge.schemas import BAR_KEY

HAS_KEY = "fund_symbol IS NOT NULL AND date IS NOT NULL"
DELIVERY_ORDER = ("fetched_at", "bar_id")


def clean_deliveries(deliveries: DataFrame) -> DataFrame:
    """Drop deliveries with a null fund or date, and replace non-finite closes with null."""
    return deliveries.filter(HAS_KEY).selectExpr(
        *BAR_KEY,
        "bar_id",
        f"{finite_or_null('close')} AS close",
        "volume",
        "fetched_at",
    )


def deduplicate_deliveries(deliveries: DataFrame, **aggregates: str) -> DataFrame:
    """Keep the last fetched delivery per fund and date, breaking ties by highest ``bar_id``."""
    return get_latest_per_key(
        clean_deliveries(deliveries), BAR_KEY, DELIVERY_ORDER, **aggregates
    )


def get_latest_bars(deliveries: DataFrame) -> DataFrame:
    """Return ``fund_symbol, date, close, volume`` of each bar's latest delivery, nulls included."""
    return deduplicate_deliveries(deliveries).drop(*DELIVERY_ORDER)


def get_latest_bars_by_fund(deliveries: DataFrame) -> DataFrame:
    """Return :func:`get_latest_bars` partitioned by fund, using a single shuffle.

    Only skewed funds, with too many deliveries for one task, are first deduplicated across tasks.
    """
    cleaned = clean_deliveries(deliveries)
    num_partitions = estimate_history_partitions(get_latest_bars(deliveries))
    if is_heavy := heavy_key_test(cleaned, ["fund_symbol"]):
        cleaned = cleaned.filter(f"NOT ({is_heavy})").unionByName(
            deduplicate_deliveries(cleaned.filter(is_heavy))
        )
    return get_latest_bars(cleaned.repartition(num_partitions, "fund_symbol"))


def filter_to_catalog(df: DataFrame, funds: DataFrame) -> DataFrame:
    """Keep the rows of catalogued funds. Expects at most one row per fund and date."""
    return df.join(
        funds.selectExpr("symbol AS fund_symbol"), "fund_symbol", "left_semi"
    )


def get_price_history(
    deliveries: DataFrame, funds: DataFrame, as_of: date, period: str = DEFAULT_PERIOD
) -> DataFrame:
    """Return the deduplicated bars of catalogued funds in the period ending on ``as_of``."""
    return filter_to_catalog(
        get_latest_bars(deliveries.filter(in_period("date", as_of, period))), funds
    )


def merge_sources(
    deliveries: DataFrame, feed_bars: DataFrame, file_bars: DataFrame
) -> DataFrame:
    """Merge landed deliveries, feed responses and file lines into one bar per fund and date.

    The latest fetch takes precedence, with ties going to the feed response. File lines have no
    fetch time, so they only fill dates missing from both other sources; among them, the greatest
    file name and line number takes precedence.
    """
    landed_rows = clean_deliveries(deliveries).selectExpr(
        "*", "'price_bars' AS source_table"
    )
    feed_rows = feed_bars.selectExpr("*", "'price_fetches' AS source_table")
    file_rows = file_bars.selectExpr(
        *BAR_KEY,
        "close",
        "volume",
        "file_name",
        "line_no",
        "'price_lines' AS source_table",
    )
    candidates = landed_rows.unionByName(
        feed_rows, allowMissingColumns=True
    ).unionByName(file_rows, allowMissingColumns=True)
    # Columns that a source lacks are null after the union, and nulls sort first.
    precedence = (
        "fetched_at",
        "fetch_id",
        "position",
        "bar_id",
        "file_name",
        "line_no",
    )
    return get_latest_per_key(candidates, BAR_KEY, precedence).drop(*precedence)


def upsert_changed_histories(
    stored: DataFrame,
    incoming: DataFrame,
    newer_by: Sequence[str] = (),
    num_partitions: int | None = None,
) -> DataFrame:
    """Upsert ``incoming`` into ``stored`` and return the full history of each changed fund.

    Both inputs have one row per fund and date. An incoming bar replaces the stored one unless the
    ``newer_by`` columns show it to be older. ``changed_from`` is the fund's first date with a new
    bar or a changed close or volume; ``change_type`` is update for stored dates, otherwise insert.
    Rows are partitioned by fund into ``num_partitions`` partitions, or as many as Spark chooses.
    """
    columns = (*BAR_KEY, *newer_by, "struct(close, volume) AS bar")
    affected = stored.join(
        incoming.select("fund_symbol").distinct(), "fund_symbol", "left_semi"
    )
    versions = affected.selectExpr(*columns, "false AS arrived").unionByName(
        incoming.selectExpr(*columns, "true AS arrived")
    )
    current = get_latest_per_key(
        versions.repartition(
            *([num_partitions] if num_partitions else []), "fund_symbol"
        ),
        BAR_KEY,
        [*newer_by, "arrived"],
        old_bar="max(bar) FILTER (WHERE NOT arrived)",
    )
    return current.selectExpr(
        *BAR_KEY,
        "bar.*",
        "if(old_bar IS NULL, 'insert', 'update') AS change_type",
        f"min(CASE WHEN NOT bar <=> old_bar THEN date END) {FULL_HISTORY_WINDOW} AS changed_from",
    ).filter("changed_from IS NOT NULL")


def aggregate_weekly_bars(bars: DataFrame) -> DataFrame:
    """Aggregate to one bar per fund and calendar week (Monday to Sunday)."""
    priced_date = "CASE WHEN close IS NOT NULL THEN date END"
    return bars.groupBy(
        "fund_symbol", *exprs(f"{monday_of('date')} AS week_monday")
    ).agg(
        *exprs(
            "int(count(*)) AS bar_count",
            f"min_by(close, {priced_date}) AS first_close",
            f"max_by(close, {priced_date}) AS last_close",
            "min(close) AS low_close",
            "max(close) AS high_close",
            "try_cast(sum(cast(volume AS decimal(20,0))) AS bigint) AS total_volume",
        )
    )
