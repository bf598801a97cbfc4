"""Byte-level BPE (Radford et al., 2019): encode text to token ids and offsets, and decode it.

Encoding and decoding each take one scan and no shuffle. Only the vocabulary and a lookup table of
code point classes are broadcast. ``ids`` and ``offsets`` hold packed little-endian uint32 values.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, greatest, least, lit

from fundgauge.llm.frames import DOC_ID, BatchTransform, map_texts
from fundgauge.llm.merging import BpeMerger, Vocabulary
from fundgauge.llm.pretokenizer import Pretokenizer, splitter
from fundgauge.llm.text import concat_ranges, utf8_bytes

_VALID_TEXT = "make_valid_utf8(coalesce(string(text), '')) AS text"


def encode(docs: DataFrame, ranks_file: str) -> DataFrame:
    """Tokenize ``doc_id, text`` rows into ``doc_id, ids, offsets`` using a token ranks file.

    ``offsets`` holds each token's end byte offset in the UTF-8 text. Texts are never truncated, and
    special token strings are treated as ordinary text. When pairs have equal rank, the leftmost is
    merged first.

    A null or empty text yields no tokens, and invalid UTF-8 is replaced with U+FFFD. Rows are
    encoded independently, including duplicates and null ids. Other columns are ignored, and empty
    input returns no rows.
    """
    lookup_tables = {
        "vocabulary": tuple(Vocabulary.read(ranks_file)),
        "splitter": tuple(splitter()),
    }
    # Each worker loads a broadcast once, so the merger cached in it is reused by later tasks.
    broadcast_tables = docs.sparkSession.sparkContext.broadcast(lookup_tables)

    def create_encoder() -> BatchTransform:
        worker_state = broadcast_tables.value
        vocabulary = Vocabulary(*worker_state["vocabulary"])
        pretokenizer = Pretokenizer(*worker_state["splitter"])
        if "merger" not in worker_state:
            worker_state["merger"] = BpeMerger(vocabulary)

        def encode_batch(batch: pa.RecordBatch) -> dict:
            data, byte_bounds = utf8_bytes(batch["text"])
            ids = worker_state["merger"].ids(data, pretokenizer.cuts(data, byte_bounds))
            token_ends = np.cumsum(vocabulary.sizes[ids])
            token_bounds = np.searchsorted(token_ends, byte_bounds, side="right")
            offsets = (
                token_ends - np.repeat(byte_bounds[:-1], np.diff(token_bounds))
            ).astype("<u4")
            return {
                "doc_id": batch["doc_id"],
                "ids": _split_bytes(ids, token_bounds),
                "offsets": _split_bytes(offsets, token_bounds),
            }

        return encode_batch

    texts = docs.selectExpr(DOC_ID, _VALID_TEXT)
    return map_texts(
        texts,
        create_encoder,
        "doc_id long, ids binary, offsets binary",
        slice_bytes=1 << 20,
    )


def decode(
    encoded: DataFrame,
    ranks_file: str,
    start: Column | int = 0,
    end: Column | int | None = None,
) -> DataFrame:
    """Decode bytes ``start`` to ``end`` of each row, returning ``doc_id, ids, decoded``.

    ``encoded`` has columns ``doc_id, ids, offsets``. The offsets locate the tokens that overlap the
    span, and only those are decoded and returned. ``offsets`` may be null when unavailable, as for
    model output. ``decoded`` is binary because a token may end inside a multi-byte character.

    A null ``start`` or ``end`` leaves that side unbounded, and spans are clipped to the text. Null
    ``ids`` are treated as empty. A row decodes to null if it has an out-of-vocabulary id or its
    offsets and ids differ in length. Rows of any length are decoded independently, including
    duplicates and null ``doc_id`` values. Other columns are ignored; empty input returns no rows.
    """
    vocab_bytes, token_sizes, *_ = Vocabulary.read(ranks_file)
    # Append a zero-length sentinel token that all out-of-range ids are clipped to.
    token_sizes = np.append(token_sizes, 0)
    broadcast_vocab = encoded.sparkSession.sparkContext.broadcast(
        (vocab_bytes, token_sizes, np.cumsum(token_sizes) - token_sizes)
    )

    def decode_batch(batch: pa.RecordBatch) -> dict:
        rows = zip(
            *(batch[name].to_pylist() for name in ("ids", "offsets", "start", "end"))
        )
        ids, decoded = zip(
            *(_encode_span(*row, *broadcast_vocab.value) for row in rows)
        )
        return {"doc_id": batch["doc_id"], "ids": ids, "decoded": decoded}

    spans = encoded.select(
        expr(DOC_ID),
        coalesce("ids", lit(b"")).alias("ids"),
        col("offsets").cast("binary"),
        greatest(lit(start).cast("long"), lit(0)).alias("start"),
        least(lit(end).cast("long"), lit(2**32)).alias("end"),
    )
    schema = "doc_id long, ids binary, decoded binary"
    return map_texts(spans, lambda: decode_batch, schema, column="ids")


def _split_bytes(values: np.ndarray, bounds: np.ndarray) -> list[bytes]:
    return [values[start:end].tobytes() for start, end in pairwise(bounds.tolist())]


def _encode_span(
    packed_ids: bytes,
    offsets: bytes | None,
    start: int,
    end: int,
    vocab_bytes: np.ndarray,
    vocab_sizes: np.ndarray,
    vocab_starts: np.ndarray,
) -> tuple[bytes, bytes | None]:
    if len(packed_ids) % 4 or (offsets is not None and len(offsets) != len(packed_ids)):
        return packed_ids, None
    if start >= end:
        return b"", b""
    ids = np.frombuffer(packed_ids, "<u4")
    token_sizes = vocab_sizes.take(ids, mode="clip")
    if not token_sizes.all():
        return packed_ids, None
    token_ends = (
        token_sizes.cumsum() if offsets is None else np.frombuffer(offsets, "<u4")
    )
    first, last = token_ends.searchsorted([start + 1, end]).tolist()
    ids = ids[first : last + 1]
    skipped_bytes = int(token_ends[first - 1]) if first else 0
    decoded = vocab_bytes[
        concat_ranges(vocab_starts[ids], token_sizes[first : last + 1])
    ]
    return ids.tobytes(), decoded[start - skipped_bytes : end - skipped_bytes].tobytes()
