"""Helpers for building and collecting small synthetic test datasets."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructType

from fundgauge import schemas
from fundgauge.sources.inputs import INPUT_SCHEMAS, get_input_path

OLD_TIMESTAMP = datetime(2020, 1, 1)

BARS_SCHEMA = schemas.struct(
    fund_symbol=schemas.STRING,
    date=schemas.DATE,
    close=schemas.DOUBLE,
    volume=schemas.LONG,
)


def bar_date(bar_number: int) -> date:
    """Return the date of the bar with the given 1-based number."""
    return date(2024, 1, 1) + timedelta(bar_number - 1)


def make_arrow_table(
    schema: StructType, rows: Iterable[Mapping | Sequence]
) -> pa.Table:
    """Build an Arrow table from tuples or dicts.

    Missing dict keys become nulls, and decimal columns accept plain numbers.
    """
    records = [
        dict(row if isinstance(row, Mapping) else zip(schema.names, row))
        for row in rows
    ]
    for field in schema:
        if isinstance(field.dataType, DecimalType):
            for record in records:
                if (value := record.get(field.name)) is not None:
                    record[field.name] = Decimal(f"{value:.{field.dataType.scale}f}")
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark: SparkSession, schema: StructType | str, rows: Iterable) -> DataFrame:
    """Build a DataFrame from rows in any format accepted by ``make_arrow_table``."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_tables(input_dir: Path, **tables: Iterable) -> str:
    """Write each input table as Parquet and return the directory path."""
    input_dir.mkdir(exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(INPUT_SCHEMAS[name], rows), get_input_path(input_dir, name)
        )
    return str(input_dir)


def make_bars_df(spark: SparkSession, **closes: Iterable[float | None]) -> DataFrame:
    """Build deduplicated price bars on consecutive days from each fund's closing prices."""
    rows = [
        (s, bar_date(n), c, 100)
        for s, series in closes.items()
        for n, c in enumerate(series, 1)
    ]
    return make_df(spark, BARS_SCHEMA, rows)


def make_funds_df(
    spark: SparkSession, *symbols: str, category: str | None = "Equity"
) -> DataFrame:
    """Build a funds table with one row per symbol."""
    return make_df(
        spark,
        schemas.FUNDS,
        [(s, f"{s} fund", category, OLD_TIMESTAMP) for s in symbols],
    )


def make_listings_df(spark: SparkSession, *symbols: str) -> DataFrame:
    """Build one valid fund listing per symbol."""
    rows = [(n, s, f"{s} fund", "Equity", OLD_TIMESTAMP) for n, s in enumerate(symbols)]
    return make_df(spark, schemas.FUND_LISTINGS, rows)


def metric_rows(symbol: str, **columns: Sequence[float | None]) -> list[dict]:
    """Build stored metric rows on consecutive days; unspecified metrics default to 1."""
    defaults = {
        "fund_symbol": symbol,
        "created_at": OLD_TIMESTAMP,
        **dict.fromkeys(schemas.METRIC_TYPES, 1),
    }
    return [
        {**defaults, "date": bar_date(n), **dict(zip(columns, values))}
        for n, values in enumerate(zip(*columns.values(), strict=True), 1)
    ]


def collect_column(df: DataFrame, column: str, *order_by: str) -> list:
    """Collect one column's values, sorted by ``order_by`` (fund and date by default)."""
    return [row[column] for row in df.orderBy(*(order_by or schemas.BAR_KEY)).collect()]


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, df.collect()), key=lambda row: [(v is not None, v) for v in row]
    )
