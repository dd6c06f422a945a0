"""Vectorized word tokenization that uses byte offsets to avoid allocating an object per word."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from assetlife.llm.batches import binary_array, splitmix64, text_bytes

# Words up to this many bytes use vectorized hashing, eight bytes at a time.
_SHORT_BYTES = 32
_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


class TokenizedTexts(NamedTuple):
    """Texts split on ASCII whitespace, with ASCII letters lowercased.

    Attributes:
        data: Concatenated UTF-8 bytes of all texts, each padded with spaces on both sides.
        origins: Start offset of each text in ``data``.
        edges: Alternating start and end offsets of the words in ``data``.
        offsets: Text boundaries as word indices.
    """

    data: np.ndarray
    origins: np.ndarray
    edges: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        empty, space, padding = (
            pa.scalar(" " * size, texts.type) for size in (0, 1, 8)
        )
        lowercased = pc.ascii_lower(texts).fill_null(empty)
        data, bounds = text_bytes(
            pc.binary_join_element_wise(space, lowercased, padding, empty)
        )
        is_whitespace = (data == ord(" ")) | ((data >= 0x09) & (data <= 0x0D))
        edges = np.flatnonzero(np.diff(is_whitespace, prepend=True))
        return cls(data, bounds[:-1] + 1, edges, edges.searchsorted(bounds) // 2)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        starts = self.edges[::2]
        sizes = self.edges[1::2] - self.edges[::2]
        uint64_view = np.ndarray(
            max(len(self.data) - 7, 0), "<u8", self.data, strides=(1,)
        )
        size_salts = splitmix64(np.arange(_SHORT_BYTES + 1, dtype=np.uint64))
        hashes = uint64_view[starts] & _MASKS.take(sizes, mode="clip")
        hashes = splitmix64(hashes + size_salts.take(sizes, mode="clip"))
        pending = np.flatnonzero(sizes > 8)
        for offset in range(8, _SHORT_BYTES, 8):
            remaining = sizes[pending] - offset
            next_block = uint64_view[starts[pending] + offset] & _MASKS.take(
                remaining, mode="clip"
            )
            hashes[pending] = splitmix64(hashes[pending] + next_block)
            pending = pending.compress(remaining > 8)
        view = memoryview(self.data)
        spans = self.edges.reshape(-1, 2)[pending].tolist()
        long_word_hashes = (
            xxhash.xxh3_64_intdigest(view[start:end]) for start, end in spans
        )
        hashes[pending] = np.fromiter(long_word_hashes, np.uint64, len(pending))
        return hashes

    def numbers(self, word_indices: np.ndarray) -> np.ndarray:
        """Dictionary-encode the selected words, so that only identical words share an ID."""
        if not len(word_indices):
            return np.empty(0, np.int32)
        words = binary_array(self.data, self.edges).take(2 * word_indices)
        return words.dictionary_encode().indices.to_numpy()
