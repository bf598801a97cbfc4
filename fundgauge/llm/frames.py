"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fundgauge.session import new_scratch_path, get_shuffle_partitions

BatchTransform = Callable[[pa.RecordBatch], Mapping[str, object]]

DOC_ID = "bigint(doc_id) AS doc_id"
TEXT = "coalesce(string(text), '') AS text"

# Join key that identifies a row even if its id is null or shared with another text. The cast
# matches the key's type when read back from storage; otherwise joining on it needs an extra shuffle.
_KEY_TYPE = "struct<doc_id: long, text_hash: long>"
ROW_KEY = f"CAST(struct(doc_id, xxhash64(string(text))) AS {_KEY_TYPE}) AS row_key"
ROW_KEY_FIELD = f"row_key {_KEY_TYPE}"

# Selects the 20% of documents held out from all model training. Evaluates to null for a null id.
HOLDOUT_CONDITION = "crc32(binary(string(doc_id))) % 5 = 0"

JOB_SETTINGS = {
    # Shuffle files are no longer needed once a table has been materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}

_temp_paths: ContextVar[list[str] | None] = ContextVar("short_lived", default=None)


def job(run: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an entry point, whose first argument is a session, to run with ``JOB_SETTINGS``.

    Values set by the application take precedence, and the session config is restored afterwards.
    Operators never modify the config, and these settings do not affect results.
    """

    @wraps(run)
    def with_settings(spark: SparkSession, *args, **kwargs) -> DataFrame:
        unset_keys = [key for key in JOB_SETTINGS if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, JOB_SETTINGS[key])
        try:
            return run(spark, *args, **kwargs)
        finally:
            for key in unset_keys:
                spark.conf.unset(key)

    return with_settings


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``df`` to shared scratch storage and read it back, so it survives executor loss."""
    return _write_and_reload(df, compression, _temp_paths.get())


def materialize_aggregate(df: DataFrame) -> DataFrame:
    """Coalesce and materialize a small aggregate, to avoid one tiny file per shuffle partition.

    Each task handles up to 16 partitions, as long as that leaves no core idle.
    """
    spark = df.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism, -(-get_shuffle_partitions(spark) // 16)
    )
    return materialize(df.coalesce(num_partitions))


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[..., DataFrame]]:
    """Delete the tables materialized inside the ``with`` block on exit.

    Yields a function that materializes a result so that it remains available after the block.
    """
    scope_paths, parent_paths = [], _temp_paths.get()
    token = _temp_paths.set(scope_paths)
    try:
        yield lambda df, compression=None: _write_and_reload(
            df, compression, parent_paths
        )
    finally:
        _temp_paths.reset(token)
        for path in map(getattr(spark._jvm, "org.apache.hadoop.fs.Path"), scope_paths):
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def _write_and_reload(
    df: DataFrame, compression: str | None, cleanup_paths: list[str] | None
) -> DataFrame:
    path = new_scratch_path(df.sparkSession, "corpus")
    df.write.parquet(path, compression=compression)
    if cleanup_paths is not None:
        cleanup_paths.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def uniform(*keys: object) -> str:
    """Return SQL for a uniform value in [0, 1) hashed from ``keys``, stable across task retries."""
    return f"(shiftrightunsigned(xxhash64({', '.join(map(str, keys))}), 11) / {2**53}D)"


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given ``lengths``."""
    return pa.ListArray.from_arrays(
        np.r_[0, np.cumsum(lengths)].astype(np.int32), values
    )


def map_texts(
    df: DataFrame,
    transform_factory: Callable[[], BatchTransform],
    schema: str,
    slice_bytes: int = 1 << 19,
    column: str = "text",
) -> DataFrame:
    """Apply a transform to Arrow batch slices holding about ``slice_bytes`` of ``column`` each.

    The column must not contain nulls, and a text is never split across slices. Each task calls
    ``transform_factory`` once to create its transform, which returns the ``schema`` columns by name.
    """
    output_schema = arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transform = None
        for batch in batches:
            transform = transform or transform_factory()
            for batch_slice in _slice_batch(batch, column, slice_bytes):
                yield pa.RecordBatch.from_pydict(
                    transform(batch_slice), schema=output_schema
                )
        # Python workers are reused and would otherwise retain the memory freed by earlier tasks.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return df.mapInArrow(map_partition, schema)


def _slice_batch(
    batch: pa.RecordBatch, column: str, slice_bytes: int
) -> Iterator[pa.RecordBatch]:
    sizes = pc.binary_length(batch[column]).to_numpy().astype(np.int64) + 128
    starts = np.unique((np.cumsum(sizes) - sizes) // slice_bytes, return_index=True)[1]
    for start, end in zip(starts, [*starts[1:], len(sizes)]):
        yield batch.slice(start, end - start)
