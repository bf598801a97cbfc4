"""Product quantisation (Jegou et al., 2011) in integer arithmetic, trained on the full dataset.

All subvectors are sorted once along a Hilbert curve and stored in flat blocks, each with its
bounding box and the sum of its points. Every k-means iteration uses the bounding box to shortlist
the centroids that could be nearest to a point in the block (Kanungo et al., 2002). A block with a
single candidate contributes its precomputed sum; points in other blocks are compared only with
their shortlist. Bounding boxes get tighter as the number of vectors grows.

Each iteration is a single scan that shuffles only partial sums. The documented floor operations
are the only rounding, so results do not depend on block size or partitioning.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import asc_nulls_last, col, desc, from_json, lit, struct

from fundgauge.functions.sql import exprs
from fundgauge.llm.frames import (
    arrow_schema,
    to_list_array,
    scratch_tables,
    materialize,
)
from fundgauge.llm.hilbert import point_hilbert_keys
from fundgauge.llm.text import concat_ranges
from fundgauge.operators.skew import skew_aware_join

BLOCK_POINTS = 64

_BLOCKS_SCHEMA = (
    "part int, points long, low array<long>, high array<long>, sums array<long>, "
    "components array<int>, row_nos array<long>"
)


class CompressedVectors(NamedTuple):
    """``row, code, error`` per vector, and codebooks indexed by subspace, centroid and dimension."""

    codes: DataFrame
    codebooks: np.ndarray


def compress(
    embeddings: DataFrame,
    num_subspaces: int = 8,
    num_centroids: int = 16,
    num_iterations: int = 6,
    scale: int = 4096,
    block_size: int = BLOCK_POINTS,
) -> CompressedVectors:
    """Encode each ``embedding`` as a ``code`` of one byte per subspace, with its squared ``error``.

    Each component x is quantised to ``floor(scale * x)``. Codebooks are initialised from the
    ``num_centroids`` vectors with the smallest ``vec_id``, or from all vectors if there are fewer.
    Each iteration assigns every subvector to its nearest centroid, breaking ties by lowest index,
    and updates each non-empty centroid to the floor of its subvectors' mean. A final assignment
    pass produces the codes.

    All other columns are packed into the ``row`` struct to avoid name collisions. Vectors that are
    null or have a null or non-finite component are dropped. A vector is kept with a null code and
    error if its length is not the most common one divisible by ``num_subspaces``, or if a squared
    distance could overflow 64 bits. Duplicate rows count as separate vectors. Ties on id are broken
    by vector, and null ids sort last. Empty input returns no rows and empty codebooks.
    """
    if not 1 <= num_centroids <= 256:
        raise ValueError("A codebook has 1 to 256 entries")
    with scratch_tables(embeddings.sparkSession) as persist_result:
        quantized = materialize(_quantize_vectors(embeddings, scale))
        shape = _most_common_shape(quantized, num_subspaces)
        if shape is None:
            unencoded = quantized.selectExpr(
                "row", "binary(NULL) AS code", "bigint(NULL) AS error"
            )
            return CompressedVectors(
                persist_result(unencoded), np.zeros((num_subspaces, 0, 0), np.int64)
            )
        vectors = quantized.filter(f"size(vector) = {shape.length}")
        seeds = vectors.orderBy(asc_nulls_last("row.vec_id"), "vector").select("vector")
        codebooks = np.array(
            [seed.vector for seed in seeds.take(num_centroids)], np.int64
        )
        codebooks = codebooks.reshape(len(codebooks), num_subspaces, -1).swapaxes(0, 1)

        blocks = materialize(
            _build_blocks(
                _sort_by_hilbert_key(vectors, num_subspaces, shape.low, shape.high),
                block_size,
            )
        )
        for _ in range(num_iterations):
            codebooks = _update_codebooks(blocks, codebooks)
        encoded = quantized.select("row_no", "row").join(
            _assemble_codes(blocks, codebooks), "row_no", "left"
        )
        return CompressedVectors(persist_result(encoded.drop("row_no")), codebooks)


def decompress(compressed: CompressedVectors, scale: int = 4096) -> DataFrame:
    """Reconstruct vectors from their codes and return ``row, embedding``.

    A null code gives a null embedding. Rows are decoded independently, including duplicates, and
    empty input returns no rows.
    """
    codes, codebooks = compressed
    codebooks_col = from_json(
        lit(str((codebooks / scale).tolist())), "array<array<array<double>>>"
    )
    subvectors_sql = "transform(books, (book, n) -> book[int(conv(hex(substring(code, n + 1, 1)), 16, 10))])"
    return codes.withColumn("books", codebooks_col).selectExpr(
        "row", f"flatten({subvectors_sql}) AS embedding"
    )


def with_label_errors(codes: DataFrame) -> DataFrame:
    """Add ``label_error``, the total error of all rows with the same ``row.label``.

    Null labels form their own group. The total is null if all of its errors are null or it
    overflows 64 bits.
    """
    labelled = codes.selectExpr("*", "struct(row.label) AS label")
    totals = labelled.groupBy("label").agg(*exprs("try_sum(error) AS label_error"))
    return skew_aware_join(labelled, materialize(totals), ["label"]).drop("label")


def shortlist_centroids(
    low: np.ndarray, high: np.ndarray, codebook: np.ndarray
) -> np.ndarray:
    """Return a mask of the centroids that could be nearest to a point in each bounding box.

    The reference centroid is the one with the smallest distance to its farthest box corner. Any
    other centroid is pruned if the reference is preferred even at the corner most favourable to
    that centroid. Ties go to the lower index.
    """
    sq_dist_low, sq_dist_high = (
        (bound[:, None] - codebook) ** 2 for bound in (low, high)
    )
    reference = np.maximum(sq_dist_low, sq_dist_high).sum(axis=2).argmin(axis=1)
    ref_index = np.arange(len(low)), reference, None
    margin = np.minimum(
        sq_dist_low - sq_dist_low[ref_index], sq_dist_high - sq_dist_high[ref_index]
    ).sum(axis=2)
    return (margin < 0) | (
        (margin == 0) & (np.arange(len(codebook)) <= reference[:, None])
    )


def _quantize_vectors(embeddings: DataFrame, scale: int) -> DataFrame:
    """Return ``row, vector, row_no`` for finite vectors; ``vector`` is null if it risks overflow."""
    values = col("embedding").cast("array<double>").alias("values")
    max_magnitude = f"({scale} * greatest(array_max(values), -array_min(values)) + 1)"
    fits_int64 = f"size(values) * pow(2 * {max_magnitude}, 2) < {2**63}D"
    return (
        embeddings.select(struct("*").dropFields("embedding").alias("row"), values)
        .filter("forall(values, x -> abs(x) < double('inf'))")
        .selectExpr(
            "row",
            f"if({fits_int64}, transform(values, x -> int(floor({scale} * x))), NULL) AS vector",
            "monotonically_increasing_id() AS row_no",
        )
    )


def _most_common_shape(quantized: DataFrame, num_subspaces: int) -> Row | None:
    """Return the most common valid ``length`` and its typical ``low`` and ``high`` components."""
    return (
        quantized.filter(f"size(vector) > 0 AND size(vector) % {num_subspaces} = 0")
        .groupBy(*exprs("size(vector) AS length"))
        .agg(
            *exprs(
                "count(*) AS vectors",
                "approx_percentile(array_min(vector), 0.1, 100) AS low",
                "approx_percentile(array_max(vector), 0.9, 100) AS high",
            )
        )
        .orderBy(desc("vectors"), "length")
        .first()
    )


def _lists_to_matrix(lists: pa.Array, width: int) -> np.ndarray:
    return lists.flatten().to_numpy().astype(np.int64).reshape(-1, width)


def _matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def _sort_by_hilbert_key(
    vectors: DataFrame, num_subspaces: int, low: int, high: int
) -> DataFrame:
    """Return one ``point`` per subvector, in Hilbert curve order.

    Including ``row_no`` in the range key spreads duplicate vectors across tasks to avoid skew.
    """

    def split_and_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _lists_to_matrix(
                batch["vector"], len(batch["vector"][0]) // num_subspaces
            )
            columns = {
                "part": np.tile(np.arange(num_subspaces, dtype=np.int32), len(batch)),
                "place": point_hilbert_keys(points, low, high),
                "row_no": np.repeat(batch["row_no"].to_numpy(), num_subspaces),
                "point": _matrix_to_lists(points.astype(np.int32)),
            }
            yield pa.record_batch(columns)

    sort_keys = ("part", "place", "row_no")
    return (
        vectors.select("row_no", "vector")
        .mapInArrow(
            split_and_key, "part int, place long, row_no long, point array<int>"
        )
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("place")
    )


def _split_by_part(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        subspaces = batch["part"].to_numpy()
        for subspace in np.unique(subspaces).tolist():
            yield subspace, batch.filter(subspaces == subspace)


def _build_blocks(sorted_points: DataFrame, block_size: int) -> DataFrame:
    schema = arrow_schema(_BLOCKS_SCHEMA)

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, batch in _split_by_part(batches):
            width, offsets = len(batch["point"][0]), np.arange(
                0, len(batch), block_size
            )
            points, counts = _lists_to_matrix(batch["point"], width), np.diff(
                offsets, append=len(batch)
            )
            columns = [
                batch["part"].take(offsets),
                counts,
                *(
                    _matrix_to_lists(ufunc.reduceat(points, offsets))
                    for ufunc in (np.minimum, np.maximum, np.add)
                ),
                to_list_array(batch["point"].flatten(), counts * width),
                to_list_array(batch["row_no"], counts),
            ]
            yield pa.record_batch(columns, schema=schema)

    return sorted_points.mapInArrow(pack_blocks, _BLOCKS_SCHEMA)


def _iter_shortlists(
    batches: Iterator[pa.RecordBatch], codebooks: np.ndarray
) -> Iterator[tuple[int, pa.RecordBatch, np.ndarray]]:
    """Yield a subspace index, a chunk of up to 256 of its blocks, and their centroid shortlists."""
    for subspace, blocks in _split_by_part(batches):
        for offset in range(0, len(blocks), 256):
            chunk = blocks.slice(offset, 256)
            low, high = (
                _lists_to_matrix(chunk[bound], codebooks.shape[2])
                for bound in ("low", "high")
            )
            yield subspace, chunk, shortlist_centroids(low, high, codebooks[subspace])


def _assign_nearest_centroids(
    blocks: pa.RecordBatch, shortlists: np.ndarray, codebook: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the blocks' points, their nearest shortlisted centroids and the squared distances."""
    points = _lists_to_matrix(blocks["components"], codebook.shape[1])
    counts = blocks["points"].to_numpy()
    offsets = np.cumsum(counts) - counts
    assignments = np.zeros(len(points), np.int32)
    min_distances = np.full(len(points), np.iinfo(np.int64).max)
    for centroid_id, block_mask in enumerate(shortlists.T):
        point_ids = concat_ranges(offsets[block_mask], counts[block_mask])
        diffs = points[point_ids] - codebook[centroid_id]
        distances = np.einsum("pd,pd->p", diffs, diffs)
        is_closer = distances < min_distances[point_ids]
        assignments[point_ids[is_closer]], min_distances[point_ids[is_closer]] = (
            centroid_id,
            distances[is_closer],
        )
    return points, assignments, min_distances


def _update_codebooks(blocks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Run one k-means iteration. Each task emits at most one row per codebook component."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(codebooks.shape, np.int64)
        counts = np.zeros(codebooks.shape[:2], np.int64)
        for subspace, chunk, shortlists in _iter_shortlists(batches, codebooks):
            is_resolved = shortlists.sum(axis=1) == 1
            block_assignments = shortlists[is_resolved].argmax(axis=1)
            np.add.at(
                sums[subspace],
                block_assignments,
                _lists_to_matrix(chunk["sums"], sums.shape[2])[is_resolved],
            )
            np.add.at(
                counts[subspace],
                block_assignments,
                chunk["points"].to_numpy()[is_resolved],
            )
            points, assignments, _ = _assign_nearest_centroids(
                chunk.filter(~is_resolved),
                shortlists[~is_resolved],
                codebooks[subspace],
            )
            np.add.at(sums[subspace], assignments, points)
            np.add.at(counts[subspace], assignments, 1)
        counts = np.repeat(counts.ravel(), sums.shape[2])
        nonempty = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "cell": nonempty,
                "total": sums.ravel()[nonempty],
                "points": counts[nonempty],
            }
        )

    totals = (
        blocks.drop("row_nos")
        .mapInArrow(compute_partial_sums, "cell long, total long, points long")
        .groupBy("cell")
        .agg(*exprs("sum(CAST(total AS decimal(28, 0)))", "sum(points)"))
    )
    updated = codebooks.copy()
    for flat_index, total, num_points in totals.collect():
        updated.flat[flat_index] = int(total) // num_points
    return updated


def _assemble_codes(blocks: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """Run the final centroid assignment and combine the subspaces into ``row_no, code, error``."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for subspace, chunk, shortlists in _iter_shortlists(batches, codebooks):
            _, assignments, min_distances = _assign_nearest_centroids(
                chunk, shortlists, codebooks[subspace]
            )
            key_columns = {
                "row_no": chunk["row_nos"].flatten(),
                "part": np.full_like(assignments, subspace),
            }
            yield pa.record_batch(
                key_columns | {"entry": assignments, "distance": min_distances}
            )

    pivot_sql = ", ".join(
        f"max(entry) FILTER (WHERE part = {subspace})"
        for subspace in range(len(codebooks))
    )
    return (
        blocks.drop("sums")
        .mapInArrow(assign, "row_no long, part int, entry int, distance long")
        .groupBy("row_no")
        .agg(*exprs(f"array({pivot_sql}) AS chosen", "sum(distance) AS error"))
        .selectExpr(
            "row_no",
            "unhex(array_join(transform(chosen, entry -> lpad(hex(entry), 2, '0')), '')) AS code",
            "error",
        )
    )
