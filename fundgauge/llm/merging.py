"""BPE merging of pre-tokenized slices. The lowest-ranked pair merges first, leftmost on ties."""

import heapq
from array import array
from base64 import b64decode
from functools import cached_property
from itertools import compress, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from fundgauge.llm.text import concat_ranges

MAX_CACHED_SLICES = 300_000
# Slices up to this many bytes are cached and merged in vectorized batches. Longer ones use a heap.
MAX_CACHED_SLICE_LENGTH = 64

_NO_MERGE = np.iinfo(np.int32).max


class Vocabulary(NamedTuple):
    """BPE vocabulary: token bytes ordered by rank (the token id), and the pair merge table."""

    data: np.ndarray
    sizes: np.ndarray
    byte_ids: np.ndarray
    pairs: np.ndarray
    merged: np.ndarray

    @classmethod
    def read(cls, ranks_file: str) -> "Vocabulary":
        """Load a file with one Base64 token and its rank per line. Every byte must be a token."""
        lines = filter(
            None, map(bytes.split, Path(ranks_file).read_bytes().splitlines())
        )
        ranks = {b64decode(token): int(rank) for token, rank in lines}
        byte_ids = [ranks.get(bytes([byte])) for byte in range(256)]
        if None in byte_ids:
            raise ValueError(
                f"{ranks_file} has no token for byte {byte_ids.index(None)}"
            )
        tokens = [b""] * (max(ranks.values()) + 1)
        merges = {}
        for token, rank in ranks.items():
            tokens[rank] = token
            for split in range(1, len(token)):
                if token[:split] in ranks and token[split:] in ranks:
                    merges[ranks[token[:split]] << 32 | ranks[token[split:]]] = rank
        int_fields = (
            list(map(len, tokens)),
            byte_ids,
            list(merges),
            list(merges.values()),
        )
        data = np.frombuffer(b"".join(tokens), np.uint8)
        return cls(data, *(np.array(values, np.int64) for values in int_fields))


class BpeMerger:
    """Encodes slices as token ids, caching results for about ``MAX_CACHED_SLICES`` short slices.

    A slice that is already a token is emitted as is, even if no sequence of merges produces it.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._byte_ids = vocabulary.byte_ids
        self._pairs = pd.Index(vocabulary.pairs)
        self._merged = np.append(vocabulary.merged, _NO_MERGE)
        data = vocabulary.data.tobytes()
        offsets = np.r_[0, np.cumsum(vocabulary.sizes)].tolist()
        tokens = (data[start:end] for start, end in pairwise(offsets))
        self._tokens = {
            token: rank.to_bytes(4, "little") for rank, token in enumerate(tokens)
        }
        self._cache = dict(self._tokens)

    def ids(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the token ids of the slices of ``data`` delimited by ``offsets``, in order."""
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        slices = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
        slices = slices.dictionary_encode()
        distinct = slices.dictionary.to_numpy(zero_copy_only=False).tolist()
        packed = list(map(self._cache.get, distinct))
        computed = self._merge(
            [piece for piece, ids in zip(distinct, packed) if ids is None]
        )
        packed = [ids or computed[piece] for piece, ids in zip(distinct, packed)]

        counts = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
        codes = slices.indices.to_numpy()
        positions = concat_ranges((np.cumsum(counts) - counts)[codes], counts[codes])
        return np.frombuffer(b"".join(packed), "<u4")[positions]

    def _merge(self, pieces: list[bytes]) -> dict[bytes, bytes]:
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        is_short = sizes <= MAX_CACHED_SLICE_LENGTH
        short_pieces = list(compress(pieces, is_short.tolist()))
        merged = dict(
            zip(
                short_pieces,
                self._side_by_side(b"".join(short_pieces), sizes[is_short]),
            )
        )
        if len(self._cache) + len(merged) > MAX_CACHED_SLICES:
            self._cache = dict(self._tokens)
        self._cache.update(merged)
        for piece in compress(pieces, (~is_short).tolist()):
            merged[piece] = self._by_heap(piece)
        return merged

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._merged[self._pairs.get_indexer(left << 32 | right)]

    def _side_by_side(self, data: bytes, sizes: np.ndarray) -> list[bytes]:
        """Merge a batch of slices, applying one merge per unfinished slice in each iteration."""
        ids = self._byte_ids[np.frombuffer(data, np.uint8)]
        bounds = np.r_[0, np.cumsum(sizes)]
        is_token = np.ones(len(ids), bool)
        # Token positions in unfinished slices, and the merge rank of each token with the next.
        active, ranks = np.arange(len(ids)), self._ranks(ids, np.roll(ids, -1))
        while len(active):
            ends = np.cumsum(sizes)
            ranks[ends - 1] = _NO_MERGE
            best = np.minimum.reduceat(
                ranks << 32 | np.arange(len(active)), ends - sizes
            )
            has_merge = best >> 32 != _NO_MERGE
            left = best[has_merge] & 0xFFFFFFFF
            ids[active[left]], is_token[active[left + 1]] = ranks[left], False
            before, token, after = (
                ids[active.take(left + step, mode="wrap")] for step in (-1, 0, 2)
            )
            ranks[left - 1], ranks[left] = self._ranks(before, token), self._ranks(
                token, after
            )
            keep_mask = np.repeat(has_merge, sizes)
            keep_mask[left + 1] = False
            active, ranks, sizes = (
                active[keep_mask],
                ranks[keep_mask],
                sizes[has_merge] - 1,
            )
        packed = ids[is_token].astype("<u4").tobytes()
        offsets = 4 * np.r_[0, np.cumsum(is_token)][bounds]
        return [packed[start:end] for start, end in pairwise(offsets.tolist())]

    @cached_property
    def _merges(self) -> dict[int, int]:
        return dict(zip(self._pairs.tolist(), self._merged.tolist()))

    def _by_heap(self, piece: bytes) -> bytes:
        """Merge one slice in O(n log n) using a min-heap and a doubly linked list of tokens."""
        byte_ids = self._byte_ids[np.frombuffer(piece, np.uint8)]
        end = len(piece)
        initial_ranks = np.append(self._ranks(byte_ids[:-1], byte_ids[1:]), _NO_MERGE)
        heap = np.sort(
            (initial_ranks << 32 | np.arange(end))[initial_ranks != _NO_MERGE]
        ).tolist()
        ids = array("q", byte_ids.tobytes())
        ranks = array("q", initial_ranks.tobytes())
        next_pos = array("i", range(1, end + 1))
        prev_pos = array("i", range(-1, end))
        while heap:
            rank, left = divmod(heapq.heappop(heap), 1 << 32)
            if ranks[left] != rank:
                continue
            right = next_pos[left]
            ids[left], ids[right], ranks[right] = rank, -1, _NO_MERGE
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for pos in (left, prev_pos[left]) if left else (left,):
                pair = (
                    ids[pos] << 32 | ids[next_pos[pos]] if next_pos[pos] < end else None
                )
                ranks[pos] = self._merges.get(pair, _NO_MERGE)
                if ranks[pos] != _NO_MERGE:
                    heapq.heappush(heap, ranks[pos] << 32 | pos)
        merged = np.asarray(ids)
        return merged[merged >= 0].astype("<u4").tobytes()
