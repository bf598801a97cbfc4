"""Tokenize documents and split the token ids into pieces that fit in a training sequence."""

import re
from collections.abc import Iterable
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, models, pre_tokenizers

from fundgauge.llm.frames import DOC_ID, TEXT, BatchTransform, map_texts, to_list_array
from fundgauge.llm.text import is_space, concat_ranges, utf8_bytes

REMEMBERED_WORDS = 1_200_000
WORDS_PER_CALL = 200


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Tokenize rows of ``doc_id, text`` into rows of ``doc_id, piece, start, length, ids``.

    ``eos_id`` is appended to every document, so null or empty text yields only that token.
    Documents longer than ``capacity`` tokens are split into pieces of that length; only the first
    piece may be shorter. ``ids`` holds the token ids as little-endian uint32 values. Each row is
    treated as a separate document, even if its id is null or duplicated. Other columns are ignored,
    and empty input produces empty output.
    """
    # Each worker loads a broadcast once, so an encoder cached in it is reused by later tasks.
    tokenizer_json = Path(tokenizer_file).read_text("utf-8")
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_json}
    )

    def make_transform() -> BatchTransform:
        worker_state = tokenizer_broadcast.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = CachingEncoder(
                Tokenizer.from_str(worker_state["definition"])
            )
        encoder = worker_state["encoder"]

        def tokenize_batch(batch: pa.RecordBatch) -> dict:
            ids, end_offsets = encoder.encode(batch["text"])
            ids, token_counts = (
                np.insert(ids, end_offsets, eos_id),
                np.diff(end_offsets, prepend=0) + 1,
            )
            piece_counts = -(-token_counts // capacity)
            doc_idx = np.repeat(np.arange(len(token_counts)), piece_counts)
            piece_idx = concat_ranges(np.zeros_like(piece_counts), piece_counts)
            piece_ends = token_counts[doc_idx] - capacity * (
                piece_counts[doc_idx] - 1 - piece_idx
            )
            piece_lengths = np.minimum(piece_ends, capacity)
            return {
                "doc_id": batch["doc_id"].take(doc_idx),
                "piece": piece_idx.astype(np.int32),
                "start": piece_ends - piece_lengths,
                "length": piece_lengths,
                "ids": [
                    piece.tobytes()
                    for piece in np.split(ids, np.cumsum(piece_lengths))[:-1]
                ],
            }

        return tokenize_batch

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_texts(
        docs.selectExpr(DOC_ID, TEXT), make_transform, schema, slice_bytes=1 << 21
    )


class CachingEncoder:
    """Tokenizer wrapper that caches token ids per word while producing identical output.

    The byte-level pre-tokenizer always ends a token between a visible character and whitespace,
    and between a letter and a comma or period, so text can safely be split and joined there. Other
    tokenizer types bypass the cache and encode whole texts. The cache is stored in Arrow arrays,
    which use far less memory than a dict.
    """

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._token_bytes = _token_bytes(tokenizer)
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and each text's end offset in them."""
        if self._token_bytes is None:
            ids = [self._ids([text]) for text in texts.to_pylist()]
            return np.concatenate(ids), np.cumsum(list(map(len, ids)))
        data, text_offsets = utf8_bytes(texts)
        is_boundary = _token_boundaries(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        buffers = pa.py_buffer(word_offsets), pa.py_buffer(data)
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, *buffers
        ).dictionary_encode()

        ids_per_word = self._encode_words(words.dictionary).take(words.indices)
        end_offsets = ids_per_word.offsets.to_numpy()[
            np.searchsorted(word_offsets, text_offsets[1:])
        ]
        return ids_per_word.flatten().to_numpy(), end_offsets.astype(np.int64)

    def _forget(self) -> None:
        self._words = pa.chunked_array([], pa.large_string())
        self._their_ids = pa.array([], pa.list_(pa.uint32()))

    def _ids(self, texts: Iterable[str]) -> np.ndarray:
        ids = (
            self._tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        )
        return np.fromiter(chain.from_iterable(ids), "<u4")

    def _encode_words(self, distinct_words: pa.Array) -> pa.ListArray:
        if len(self._words) > REMEMBERED_WORDS:
            self._forget()
        input_idx = pc.index_in(self._words, distinct_words)
        cache_idx = np.full(len(distinct_words), -1)
        cache_idx[input_idx.drop_null().to_numpy()] = np.flatnonzero(
            input_idx.is_valid().to_numpy()
        )
        cache_misses = np.flatnonzero(cache_idx < 0)
        cache_idx[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        if len(cache_misses):
            self._learn(distinct_words.take(cache_misses))
        return self._their_ids.take(cache_idx)

    def _learn(self, words: pa.Array) -> None:
        """Tokenize new words in batches and cache their ids, split per word by byte length."""
        data, offsets = utf8_bytes(words)
        last_byte_idx = offsets[1:] - 1
        is_joinable = is_space(data[offsets[:-1]]) & _ends_with_visible_char(
            data[last_byte_idx - 1], data[last_byte_idx]
        )
        texts = words.to_numpy(zero_copy_only=False)
        joined = map("".join, batched(texts[is_joinable].tolist(), WORDS_PER_CALL))
        ids = self._ids(chain(texts[~is_joinable], joined))
        order = np.argsort(is_joinable, stable=True)
        word_ends = np.diff(offsets)[order].cumsum()
        token_ends = self._token_bytes[ids].cumsum()
        token_counts = np.diff(
            np.searchsorted(token_ends, word_ends, side="right"), prepend=0
        )
        ids_per_word = to_list_array(ids, token_counts).take(np.argsort(order))
        self._words = pa.chunked_array([*self._words.chunks, words])
        self._their_ids = pa.concat_arrays([self._their_ids, ids_per_word])
        pa.default_memory_pool().release_unused()


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return each token's byte length by id, or None if the tokenizer is not plain byte-level BPE."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    vocabulary = tokenizer.get_vocab()
    if not (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and isinstance(tokenizer.model, models.BPE)
        and not (
            tokenizer.model.continuing_subword_prefix
            or tokenizer.model.end_of_word_suffix
        )
        and vocabulary.keys() >= set(pre_tokenizer.alphabet())
        and all(
            token.content.isascii() and not (token.lstrip or token.rstrip)
            for token in added_tokens
        )
        and not any(re.search(r"[\s,.]", token.content) for token in added_tokens)
    ):
        return None
    return np.bincount(list(vocabulary.values()), list(map(len, vocabulary))).astype(
        np.int64
    )


def _token_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of guaranteed token boundaries over byte offsets 0 through ``len(data)``."""
    prev_byte, next_byte = data[1:-1], data[2:]
    follows_letter = ((prev_byte | 0x20) >= ord("a")) & ((prev_byte | 0x20) <= ord("z"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[2:-1] = is_space(next_byte) & _ends_with_visible_char(
        data[:-2], prev_byte
    )
    is_boundary[2:-1] |= follows_letter & (
        (next_byte == ord(",")) | (next_byte == ord("."))
    )
    return is_boundary


def _ends_with_visible_char(prev_byte: np.ndarray, last_byte: np.ndarray) -> np.ndarray:
    """Check whether each byte pair ends in visible ASCII or U+00C0 to U+07FF (never whitespace)."""
    return ((last_byte > 0x20) & (last_byte < 0x7F)) | (
        (prev_byte >= 0xC3) & (prev_byte <= 0xDF)
    )
