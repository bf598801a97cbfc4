"""Pack pieces into fixed-capacity training sequences, using exact complements and then best fit.

Spark computes a histogram of piece lengths, :mod:`fill_patterns` turns it into packing patterns,
and Spark ranks the pieces within each length to assign them to pattern slots. Packing is global,
so it wastes no capacity at partition boundaries and does not depend on the partitioning.
"""

from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from fundgauge.functions.sql import exprs
from fundgauge.llm.fill_patterns import PackingPattern, build_packing_patterns
from fundgauge.llm.frames import arrow_schema, materialize
from fundgauge.operators.ordered import with_position

_PLACEMENT_SCHEMA = (
    "length long, first_position long, pieces long, per_sequence long, "
    "first_sequence long, first_offset long"
)


def pack_sequences(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` columns to rows of ``doc_id, piece, length``.

    Pieces are contiguous within a sequence. Every row is placed exactly once, including duplicates
    and rows with a null id. Pieces of equal length are assigned in ``doc_id, piece`` order. Other
    columns are preserved, but existing ``sequence_id`` and ``offset`` columns are replaced. A
    length that is null or outside 1 to ``capacity`` raises a ``ValueError``. Empty input returns
    no rows.
    """
    rows = materialize(
        pieces.drop("sequence_id", "offset").selectExpr(
            "struct(*) AS row",
            f"if(length BETWEEN 1 AND {capacity}, bigint(length), 0) AS length",
            "doc_id",
            "piece",
            "monotonically_increasing_id() AS row_no",
        )
    )
    histogram = dict(rows.groupBy("length").count().collect())
    if 0 in histogram:
        raise ValueError(f"{histogram[0]} pieces do not have 1 to {capacity} tokens")
    placements = pa.Table.from_pylist(
        list(_places(build_packing_patterns(histogram, capacity))),
        arrow_schema(_PLACEMENT_SCHEMA),
    )
    relative_position = "(position - first_position)"
    return (
        with_position(rows, ["length"], ["doc_id", "piece", "row_no"])
        .join(broadcast(pieces.sparkSession.createDataFrame(placements)), "length")
        .filter(f"{relative_position} BETWEEN 0 AND pieces - 1")
        .selectExpr(
            "row.*",
            f"first_sequence + {relative_position} DIV per_sequence AS sequence_id",
            f"first_offset + {relative_position} % per_sequence * length AS offset",
        )
    )


def sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the token ``ids`` of packed pieces into one row per sequence.

    Returns ``sequence_id, ids, doc_ids, offsets``. Pieces are ordered by offset, then ``doc_id``.
    A null ``doc_id`` is listed as null, and null ``ids`` are treated as empty. Duplicate rows are
    all included, and a null ``sequence_id`` forms its own group. Other columns are ignored, and
    empty input returns no rows.
    """
    piece_struct = "struct(offset, doc_id, coalesce(ids, binary('')) AS ids)"
    return (
        packed.groupBy("sequence_id")
        .agg(*exprs(f"sort_array(collect_list({piece_struct})) AS parts"))
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, binary(''), (joined, ids) -> concat(joined, ids)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )


def _places(patterns: Iterable[PackingPattern]) -> Iterator[dict]:
    """Yield one placement per pattern and length, mapping a range of pieces to sequence slots."""
    placed_counts, first_sequence = Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, per_sequence in Counter(pattern.lengths).items():
            num_pieces = per_sequence * pattern.sequences
            yield {
                "length": length,
                "first_position": placed_counts[length],
                "pieces": num_pieces,
                "per_sequence": per_sequence,
                "first_sequence": first_sequence,
                "first_offset": offset,
            }
            placed_counts[length] += num_pieces
            offset += per_sequence * length
        first_sequence += pattern.sequences
