"""Schema, key and partitioning definitions for the store's tables."""

from pyspark.sql.types import ArrayType, BooleanType, DataType

from fundgauge import schemas
from fundgauge.schemas import (
    BAR_KEY,
    CONFIDENCE,
    DATE,
    DOUBLE,
    INDICATORS,
    INT,
    LONG,
    PRICE,
    RATING_KEY,
    RATING_TYPES,
    STRING,
    TIMESTAMP,
    struct,
)
from fundgauge.store.table import TableSpec

QUARANTINE = "quarantine"


def _fund_date_spec(
    name: str, key: tuple[str, str] = BAR_KEY, **values: DataType
) -> TableSpec:
    fund_col, date_col = key
    schema = struct(**{fund_col: STRING, date_col: DATE}, **values)
    return TableSpec(name, schema, key, dated_by=date_col, bucketed_by=fund_col)


def quarantine_of(source: str) -> TableSpec:
    """Return the quarantine table spec for ``source``: raw records and their rejection reasons."""
    schema = struct(origin=STRING, reason=STRING, record=STRING)
    return TableSpec(f"{QUARANTINE}/{source}", schema, key=["origin"])


def _bar_counts_spec(history_spec: TableSpec) -> TableSpec:
    """Return the spec for a history table's total and priced bar counts per fund and quarter."""
    schema = struct(
        fund_symbol=STRING, quarter_start=DATE, last_date=DATE, bars=LONG, priced=LONG
    )
    key = ["fund_symbol", "quarter_start"]
    return TableSpec(
        f"{history_spec.name}_tally", schema, key, bucketed_by="fund_symbol"
    )


# Core tables, present in every store.

FUNDS = TableSpec("funds", schemas.FUNDS, key=["symbol"], bucketed_by="symbol")

FUND_METRICS = _fund_date_spec(
    "fund_metrics", **schemas.METRIC_TYPES, created_at=TIMESTAMP
)

RECOMMENDATIONS = TableSpec(
    "recommendations", struct(**RATING_TYPES), dated_by="week_start"
)

CORE_TABLES = (FUNDS, FUND_METRICS, RECOMMENDATIONS)

# Run report tables. Ratings are retained for every run, the others only for the latest run.

COLLECTED_ROWS = TableSpec(
    "collected_rows", struct(fund_symbol=STRING, collected_rows=LONG)
)

FUNDS_WITHOUT_PRICES = TableSpec(
    "funds_without_prices", struct(symbol=STRING, name=STRING, reason=STRING)
)

FUNDS_INSUFFICIENT_DATA = TableSpec(
    "funds_insufficient_data",
    struct(
        symbol=STRING,
        name=STRING,
        reason=STRING,
        metric_rows=INT,
        missing_features=STRING,
    ),
)

RUN_RATINGS = TableSpec(
    "run_ratings",
    struct(
        fund_symbol=STRING,
        fund_name=STRING,
        date=DATE,
        current_price=PRICE,
        week_start=DATE,
        recommendation=STRING,
        confidence=CONFIDENCE,
        created_at=TIMESTAMP,
    ),
    dated_by="week_start",
)

UNUSABLE_RESPONSES = TableSpec(
    "unusable_responses",
    struct(
        fetch_id=LONG,
        fund_symbol=STRING,
        fetched_at=TIMESTAMP,
        reason=STRING,
        error_text=STRING,
    ),
)

# Tables written by the price and maintenance jobs.

FILE_BARS = TableSpec(
    "file_bars",
    struct(
        fund_symbol=STRING,
        date=DATE,
        close=DOUBLE,
        volume=LONG,
        file_name=STRING,
        line_no=LONG,
    ),
    dated_by="date",
)

MERGED_PRICES = _fund_date_spec(
    "merged_prices", close=DOUBLE, volume=LONG, source_table=STRING
)

BACKFILL_BARS = _fund_date_spec("backfill_bars", close=DOUBLE, volume=LONG)

RAW_INDICATORS = _fund_date_spec(
    "raw_indicators", close=DOUBLE, volume=LONG, **dict.fromkeys(INDICATORS, DOUBLE)
)

COMPACTED_RECOMMENDATIONS = TableSpec(
    "compacted_recommendations",
    struct(id=LONG, **RATING_TYPES, group_rows=LONG, conflicting=BooleanType()),
    dated_by="week_start",
)

# Tables maintained by streaming jobs. Tables are single-writer, so each job has its own bars table.

_DELIVERY_TYPES = {
    "bar_id": LONG,
    "close": DOUBLE,
    "volume": LONG,
    "fetched_at": TIMESTAMP,
}

SETTLED_BARS = _fund_date_spec("settled_bars", **_DELIVERY_TYPES)
BARS_FOR_WEEKS = _fund_date_spec("bars_for_weeks", **_DELIVERY_TYPES)
BARS_FOR_METRICS = _fund_date_spec("bars_for_metrics", **_DELIVERY_TYPES)
BARS_FOR_OUTCOMES = _fund_date_spec("bars_for_outcomes", **_DELIVERY_TYPES)
BARS_FOR_METRICS_COUNTS = _bar_counts_spec(BARS_FOR_METRICS)
BARS_FOR_OUTCOMES_COUNTS = _bar_counts_spec(BARS_FOR_OUTCOMES)

WEEKLY_BARS = _fund_date_spec(
    "weekly_bars",
    ("fund_symbol", "week_monday"),
    bar_count=INT,
    first_close=DOUBLE,
    last_close=DOUBLE,
    low_close=DOUBLE,
    high_close=DOUBLE,
    total_volume=LONG,
)

FILE_LEDGER = TableSpec(
    "file_ledger",
    struct(
        file_name=STRING,
        skipped_lines=LONG,
        good_lines=LONG,
        bad_lines=LONG,
        first_bad_line=LONG,
        first_date=DATE,
        last_date=DATE,
    ),
    key=["file_name"],
    bucketed_by="file_name",
)

FETCH_HEALTH = TableSpec(
    "fetch_health",
    struct(
        window_start=TIMESTAMP,
        fetches=LONG,
        failed_fetches=LONG,
        empty_fetches=LONG,
        delivered_bars=LONG,
        failed_funds=LONG,
        day=DATE,
    ),
    key=["window_start"],
    dated_by="day",
)

FAILED_FUNDS = TableSpec(
    "failed_funds",
    struct(window_start=TIMESTAMP, fund_symbol=STRING, day=DATE),
    key=["window_start", "fund_symbol"],
    dated_by="day",
    bucketed_by="fund_symbol",
)

METRIC_SOURCES = _fund_date_spec("metric_sources", sent_at=TIMESTAMP, update_id=LONG)

LABEL_PRICES = _fund_date_spec("label_prices", close_price=PRICE, created_at=TIMESTAMP)
LABEL_PRICES_COUNTS = _bar_counts_spec(LABEL_PRICES)

LABELS = _fund_date_spec("labels", exit_date=DATE, future_return=DOUBLE, label=INT)

_SETTLED_RATING_TYPES = {
    "rated_class": INT,
    "confidence": CONFIDENCE,
    "created_at": TIMESTAMP,
    "id": LONG,
}

SETTLED_RATINGS = _fund_date_spec(
    "settled_ratings", RATING_KEY, **_SETTLED_RATING_TYPES
)

CURRENT_RATINGS = TableSpec(
    "current_ratings",
    struct(
        fund_symbol=STRING,
        week_start=DATE,
        recommendation=STRING,
        confidence=CONFIDENCE,
        previous_recommendation=STRING,
        change_type=STRING,
        newest_two=ArrayType(struct(week_start=DATE, **_SETTLED_RATING_TYPES)),
    ),
    key=["fund_symbol"],
    bucketed_by="fund_symbol",
)

OUTCOMES = _fund_date_spec(
    "outcomes",
    RATING_KEY,
    rated_class=INT,
    confidence=CONFIDENCE,
    entry_date=DATE,
    exit_date=DATE,
    realized_return=DOUBLE,
    realized_class=INT,
)

LIVE_RATINGS = TableSpec(
    "live_ratings",
    struct(
        update_id=LONG,
        fund_symbol=STRING,
        date=DATE,
        current_price=DOUBLE,
        recommendation=STRING,
        confidence=DOUBLE,
    ),
    dated_by="date",
)
