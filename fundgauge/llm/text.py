"""Vectorized word, shingle and character operations on text batches, using flat NumPy arrays."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Constants from the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + counts[i])`` for every ``i``."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(
        counts.sum()
    )


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return the distinct ``values`` in ascending order."""
    values = np.sort(values)
    return np.concatenate((values[:1], values[1:][values[1:] != values[:-1]]))


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and each text's start offset, plus the final end offset."""
    texts = texts.cast(pa.large_string())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 32) | ((data >= 9) & (data <= 13))


def code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Pad each text with a space on both sides and return the flat code points and text offsets."""
    joined = "".join(f" {text} " for text in texts).encode("utf-32-le")
    return np.frombuffer(joined, np.uint32), np.cumsum(
        [0, *(len(text) + 2 for text in texts)]
    )


def collapse_spaces(
    codes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Collapse consecutive spaces within each text into a single space."""
    space_mask = codes == 32
    is_repeated = np.r_[False, space_mask[1:] & space_mask[:-1]][: len(codes)]
    is_repeated[offsets[:-1]] = False
    return without(codes, offsets, is_repeated)


def without(
    codes: np.ndarray, offsets: np.ndarray, drop_mask: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Remove the code points selected by ``drop_mask`` and adjust the text offsets to match."""
    return codes[~drop_mask], offsets - np.searchsorted(
        np.flatnonzero(drop_mask), offsets
    )


class Words:
    """A batch of texts, ASCII-lowercased and split into words on ASCII whitespace.

    Words are indexed across the whole batch: text ``i`` has ``counts[i]`` words starting at index
    ``firsts[i]``. ``starts`` and ``ends`` are the words' byte offsets in ``data``, and ``bounds``
    holds the texts' byte offsets.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.bounds = utf8_bytes(pc.ascii_lower(texts))
        is_word_byte = ~is_space(self.data)
        continues_word = np.r_[False, is_word_byte] & np.r_[is_word_byte, False]
        continues_word[self.bounds] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        word_offsets = np.searchsorted(self.starts, self.bounds)
        self.firsts = word_offsets[:-1]
        self.counts = np.diff(word_offsets)

        num_words = len(self.starts)
        powers = np.full(num_words, GOLDEN_GAMMA, np.uint64).cumprod()
        self._inverse_powers = np.full(
            num_words, pow(GOLDEN_GAMMA, -1, 2**64), np.uint64
        ).cumprod()
        self._sums = np.r_[
            np.zeros(1, np.uint64), (self._word_hashes() * powers).cumsum()
        ]

    def _word_hashes(self) -> np.ndarray:
        padded = np.r_[self.data, np.zeros(8, np.uint8)]
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        chunk_counts = (self.ends - self.starts + 7) // 8
        chunk_starts = np.repeat(self.starts, chunk_counts) + 8 * concat_ranges(
            np.zeros_like(chunk_counts), chunk_counts
        )
        remaining_bytes = (np.repeat(self.ends, chunk_counts) - chunk_starts).astype(
            np.uint64
        )
        chunk_values = uint64_view[chunk_starts] << (
            64 - 8 * np.minimum(remaining_bytes, 8)
        )
        return np.add.reduceat(
            mix64(chunk_values + mix64(remaining_bytes)),
            np.cumsum(chunk_counts) - chunk_counts,
        )

    def phrases(self, first_words: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Return signed 64-bit rolling hashes of the word n-grams starting at ``first_words``."""
        sums = self._sums[first_words + lengths] - self._sums[first_words]
        return mix64(sums * self._inverse_powers[first_words]).view(np.int64)

    def shingle_sets(
        self, first_words: np.ndarray, word_counts: np.ndarray, shingle_size: int
    ) -> list[np.ndarray]:
        """Return the sorted, distinct hashes of each span's ``shingle_size``-word shingles.

        A span shorter than ``shingle_size`` yields one shingle, and an empty span yields none.
        """
        shingle_counts = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
        shingle_sizes = np.repeat(np.minimum(word_counts, shingle_size), shingle_counts)
        hashes = self.phrases(concat_ranges(first_words, shingle_counts), shingle_sizes)
        return [
            sorted_unique(span_hashes)
            for span_hashes in np.split(hashes, np.cumsum(shingle_counts))[:-1]
        ]
