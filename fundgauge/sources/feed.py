"""Parsing of raw price feed responses, which have one row per request with an array of bars."""

from pyspark.sql import DataFrame

from fundgauge.functions.dates import known_zone, local_date
from fundgauge.functions.numbers import finite_or_null, truncate_to_bigint

IS_FAILED_RESPONSE = "error_text IS NOT NULL"
IS_EMPTY_RESPONSE = "error_text IS NULL AND (bars IS NULL OR size(bars) = 0)"


def explode_fetched_bars(fetches: DataFrame) -> DataFrame:
    """Explode successful responses into one row per bar, dated in the exchange's local time zone.

    ``position`` is the bar's 1-based index in its response. Bars with a null timestamp are
    dropped, and non-finite values become null.
    """
    request_cols = ("fund_symbol", "fetched_at")
    return (
        fetches.filter(f"NOT ({IS_FAILED_RESPONSE})")
        .selectExpr(
            "fetch_id", *request_cols, "bars", f"{known_zone('time_zone')} AS zone"
        )
        .selectExpr(
            "fetch_id", *request_cols, "zone", "posexplode(bars) AS (place, bar)"
        )
        .filter("bar.ts IS NOT NULL")
        .selectExpr(
            "fetch_id",
            "place + 1 AS position",
            *request_cols,
            f"{local_date('bar.ts', 'zone')} AS date",
            f"{finite_or_null('bar.close')} AS close",
            f"{truncate_to_bigint('bar.volume')} AS volume",
        )
    )


def find_unusable_responses(fetches: DataFrame) -> DataFrame:
    """Return the failed and empty responses, labeled with a ``reason`` column."""
    return fetches.selectExpr(
        "fetch_id",
        "fund_symbol",
        "fetched_at",
        f"CASE WHEN {IS_FAILED_RESPONSE} THEN 'failed' WHEN {IS_EMPTY_RESPONSE} THEN 'empty' END AS reason",
        "error_text",
    ).filter("reason IS NOT NULL")
