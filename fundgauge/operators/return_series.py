"""Block-wise matrix operations on return series, with one row per fund and one column per date.

The number of dates bounds the size of a row, and of any sum of rows or their products, regardless
of the number of funds. This module is pickled by value, so executors do not need the package
installed.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame

cloudpickle.register_pickle_by_value(sys.modules[__name__])

FUNDS_PER_BLOCK = 2048
MIN_RETURNS = 30

# True if a ``series`` has enough observations and is not constant.
IS_MEASURABLE = f"(size(series) >= {MIN_RETURNS} AND array_min(series.value) < array_max(series.value))"
MATRIX_ROW_SCHEMA = "matrix int, row int, cells array<double>"


def collect_series_sql(value: str) -> str:
    """Return a SQL aggregate that collects non-null ``value`` into a ``series`` by epoch day."""
    point = f"struct(unix_date(date) AS day, double({value}) AS value)"
    return f"sort_array(collect_list({point}) FILTER (WHERE {value} IS NOT NULL)) AS series"


def collect_distinct_days(df: DataFrame) -> np.ndarray:
    """Collect the sorted, distinct days on which any ``series`` has a value."""
    days = df.selectExpr("explode(series.day) AS day").distinct().toArrow()
    return np.sort(days["day"].to_numpy())


def iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a partition's record batches in slices of at most ``FUNDS_PER_BLOCK`` rows."""
    for batch in batches:
        for offset in range(0, len(batch), FUNDS_PER_BLOCK):
            yield batch.slice(offset, FUNDS_PER_BLOCK)


def normalize_series(
    funds: pa.Table | pa.RecordBatch, days: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Mean-center and L2-normalize each ``series``.

    Returns the matrix of unit vectors, with 0 on missing days, and the sample standard deviation
    of each series.
    """
    points = pc.list_flatten(funds["series"])
    counts = pc.list_value_length(funds["series"])
    point_days, values = (
        pc.struct_field(points, name).to_numpy() for name in ("day", "value")
    )
    counts = counts.to_numpy()
    offsets = np.cumsum(counts) - counts
    row_indices = np.repeat(np.arange(len(counts)), counts)
    # Scaling by a power of two is exact and prevents overflow when squaring extreme returns.
    exponents = np.frexp(np.maximum.reduceat(np.abs(values), offsets))[1]
    values = np.ldexp(values, -exponents[row_indices])
    # The second pass removes the mean's rounding error, which matters for near-constant series.
    for _ in range(2):
        values -= (np.add.reduceat(values, offsets) / counts)[row_indices]
    norms = np.sqrt(np.add.reduceat(values**2, offsets))
    unit_vectors = np.zeros((len(counts), len(days)))
    unit_vectors[row_indices, np.searchsorted(days, point_days)] = (
        values / norms[row_indices]
    )
    return unit_vectors, np.ldexp(norms / np.sqrt(counts - 1), exponents)


def matrix_to_batch(matrix: np.ndarray, matrix_id: int = 0) -> pa.RecordBatch:
    """Convert a matrix to a record batch with schema ``MATRIX_ROW_SCHEMA``."""
    num_rows, num_cols = matrix.shape
    row_offsets = np.arange(num_rows + 1, dtype=np.int32)
    cells = pa.ListArray.from_arrays(row_offsets * num_cols, matrix.ravel())
    matrix_ids = np.full(num_rows, matrix_id, np.int32)
    return pa.record_batch(
        {"matrix": matrix_ids, "row": row_offsets[:-1], "cells": cells}
    )


def rows_to_matrix(rows: pa.Table) -> np.ndarray:
    """Convert ``MATRIX_ROW_SCHEMA`` rows to a matrix, ordered by row index."""
    return (
        pc.list_flatten(rows.sort_by("row")["cells"]).to_numpy().reshape(len(rows), -1)
    )


def sum_matrices(df: DataFrame) -> DataFrame:
    """Sum matrices with the same ID element-wise across all partitions."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            keys = zip(batch["matrix"].to_pylist(), batch["row"].to_pylist())
            for key, cells in zip(keys, batch["cells"].to_numpy(zero_copy_only=False)):
                totals[key] = totals.get(key, 0) + cells
        if totals:
            matrix_ids, row_indices = np.array(list(totals), np.int32).T.copy()
            yield pa.record_batch(
                {"matrix": matrix_ids, "row": row_indices, "cells": [*totals.values()]}
            )

    return df.repartition("matrix", "row").mapInArrow(sum_partition, MATRIX_ROW_SCHEMA)
