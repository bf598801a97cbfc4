"""Convert an Arrow table's ``vector`` column to matrices of unit vectors, one per dimension."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

DIGEST = "struct(xxhash64(vector) AS low, xxhash64(1, vector) AS high) AS digest"


def group_by_dimension(table: pa.Table) -> Iterator[tuple[int, pa.Table]]:
    """Yield each distinct vector dimension with its rows."""
    dimensions = pc.list_value_length(table["vector"])
    for dimension in sorted(dimensions.unique().to_pylist()):
        yield dimension, table.filter(pc.equal(dimensions, dimension))


def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Table]]:
    """Apply :func:`group_by_dimension` to slices of up to 1,024 rows."""
    for batch in batches:
        for offset in range(0, len(batch), 1024):
            yield from group_by_dimension(pa.table(batch.slice(offset, 1024)))


def to_unit_matrix(table: pa.Table, column: str = "vector") -> np.ndarray:
    """Stack vectors of equal dimension into a matrix with L2-normalised rows.

    Each vector is first divided by its largest absolute component to avoid overflow.
    """
    matrix = (
        pc.list_flatten(table[column])
        .to_numpy()
        .astype(np.float64)
        .reshape(len(table), -1)
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
