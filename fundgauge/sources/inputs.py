"""Readers for the input tables, each a Parquet file or directory at ``<folder>/<name>.parquet``."""

import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fundgauge import schemas
from fundgauge.session import get_shuffle_partitions

INPUT_SCHEMAS = {
    "funds": schemas.FUNDS,
    "fund_listings": schemas.FUND_LISTINGS,
    "price_bars": schemas.PRICE_BARS,
    "price_fetches": schemas.PRICE_FETCHES,
    "price_lines": schemas.PRICE_LINES,
    "fund_metrics": schemas.FUND_METRICS,
    "metric_updates": schemas.METRIC_UPDATES,
    "recommendations": schemas.RECOMMENDATIONS,
    "pending_scores": schemas.PENDING_SCORES,
}

BATCH_BYTES_PER_TASK = 256 << 20


def get_input_path(folder: str, name: str) -> str:
    """Return the path of the input table ``name``."""
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table with its declared schema to avoid opening files for schema inference."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(get_input_path(folder, name))


def read_inputs(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read multiple input tables in the given order."""
    return [read_input(spark, folder, name) for name in names]


def stream_input(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a file stream, including both existing and newly arriving files.

    Each micro-batch is limited to ``files_per_batch`` files or, by default, to
    ``BATCH_BYTES_PER_TASK`` bytes per shuffle partition.
    """
    reader = spark.readStream.schema(INPUT_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option(
            "maxBytesPerTrigger", get_shuffle_partitions(spark) * BATCH_BYTES_PER_TASK
        )
    # Files moved into the directory keep their modification time and must not be skipped as old.
    reader = reader.option("maxFileAge", "36500d")
    # The file source rejects a path to a single file but accepts a glob that matches one.
    escaped_folder = re.sub(r"([\\*?\[\]{}])", r"\\\1", str(folder).rstrip("/"))
    return reader.parquet(f"{escaped_folder}/{{{name}.parquet}}")


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small or empty DataFrame as a local relation that the optimizer can inspect."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    if not records:
        null_exprs = [
            f"cast(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in schema
        ]
        return spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
