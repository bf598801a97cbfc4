"""Column names and types shared by the inputs, the store and the model."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
PRICE = DecimalType(10, 2)
MEASURE = DecimalType(8, 4)
CONFIDENCE = DecimalType(5, 4)

BAR_KEY = ("fund_symbol", "date")
RATING_KEY = ("fund_symbol", "week_start")

RETURNS = ("returns_1w", "returns_1m", "returns_3m", "returns_6m", "returns_1y")
MEASURES = (*RETURNS, "volatility_30d", "sharpe_ratio", "rsi_14")
INDICATORS = (*MEASURES, "sma_50", "sma_200")

# Numerator and denominator of each trend ratio.
TREND_RATIOS = {
    "price_to_sma50": ("close_price", "sma_50"),
    "price_to_sma200": ("close_price", "sma_200"),
    "sma50_to_sma200": ("sma_50", "sma_200"),
}

# Model input columns, in feature vector order.
FEATURES = (*MEASURES, *TREND_RATIOS)

# Storage type of each numeric metric column.
METRIC_TYPES = {
    "close_price": PRICE,
    "volume": LONG,
    **dict.fromkeys(MEASURES, MEASURE),
    "sma_50": PRICE,
    "sma_200": PRICE,
}

# Maximum length, in code points, of each string column in the fund catalog.
TEXT_LIMITS = {"symbol": 10, "name": 200, "category": 100}


def struct(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


FUNDS = struct(symbol=STRING, name=STRING, category=STRING, created_at=TIMESTAMP)

FUND_LISTINGS = struct(
    listing_id=LONG, symbol=STRING, name=STRING, category=STRING, submitted_at=TIMESTAMP
)

PRICE_BARS = struct(
    bar_id=LONG,
    fund_symbol=STRING,
    date=DATE,
    close=DOUBLE,
    volume=LONG,
    fetched_at=TIMESTAMP,
)

PRICE_FETCHES = struct(
    fetch_id=LONG,
    fund_symbol=STRING,
    fetched_at=TIMESTAMP,
    time_zone=STRING,
    error_text=STRING,
    bars=ArrayType(
        struct(
            ts=TIMESTAMP,
            open=DOUBLE,
            high=DOUBLE,
            low=DOUBLE,
            close=DOUBLE,
            volume=DOUBLE,
        )
    ),
)

PRICE_LINES = struct(file_name=STRING, line_no=LONG, line_text=STRING)

FUND_METRICS = struct(
    fund_symbol=STRING, date=DATE, **METRIC_TYPES, created_at=TIMESTAMP
)

METRIC_UPDATES = struct(
    update_id=LONG,
    batch_id=LONG,
    fund_symbol=STRING,
    date=DATE,
    **dict.fromkeys(METRIC_TYPES, DOUBLE),
    sent_at=TIMESTAMP,
)

# Storage type of each rating column.
RATING_TYPES = {
    "fund_symbol": STRING,
    "recommendation": STRING,
    "confidence": CONFIDENCE,
    "current_price": PRICE,
    "week_start": DATE,
    "created_at": TIMESTAMP,
}

RECOMMENDATIONS = struct(id=LONG, **RATING_TYPES)

PENDING_SCORES = struct(
    score_id=LONG,
    fund_symbol=STRING,
    date=DATE,
    current_price=DOUBLE,
    classes=ArrayType(INT),
    probabilities=ArrayType(DOUBLE),
)
