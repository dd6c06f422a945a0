"""Feature extraction for the two disjoint document views used in co-training.

- *Content* features describe the text itself: byte bigram frequencies and word repetition rates.
- *Metadata* features describe the crawled page: categories such as source and language, size,
  line count, whitespace, capitalisation and compression ratio.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard

from assetlife.llm.batches import splitmix64, text_bytes, word_hashes

PAIR_BUCKETS, CATEGORY_BUCKETS = 192, 48
CONTENT_FEATURES = PAIR_BUCKETS + 2
METADATA_FEATURES = CATEGORY_BUCKETS + 12

_SPACES, _LINE_ENDS, _CAPITALS, _DIGITS, _STOPS, _SIGNS, _LETTERS = range(7)


def extract_content_features(texts: pa.Array) -> np.ndarray:
    """Return square-root frequencies of hashed byte bigrams and two word repetition rates per text."""
    data, offsets = text_bytes(texts)
    bigrams = data.astype(np.uint16) << 8
    bigrams[:-1] |= data[1:]
    bigrams[offsets[1:][np.diff(offsets) > 0] - 1] &= 0xFF00
    bucket_lookup = (
        splitmix64(np.arange(1 << 16, dtype=np.uint64)) % PAIR_BUCKETS
    ).astype(np.uint8)

    hashes, word_offsets = word_hashes(texts)
    hashes += np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(word_offsets))
    is_consecutive_repeat = np.zeros(len(hashes), bool)
    is_consecutive_repeat[1:] = hashes[1:] == hashes[:-1]
    return np.column_stack(
        [
            np.sqrt(_shares(bucket_lookup[bigrams], offsets, PAIR_BUCKETS)),
            _shares(is_consecutive_repeat, word_offsets, 2)[:, 1],
            _shares(pd.Index(hashes).duplicated(), word_offsets, 2)[:, 1],
        ]
    )


def extract_metadata_features(texts: pa.Array, categories: pa.Array) -> np.ndarray:
    """Return hashed ``categories`` and size, layout and compression features per document."""
    data, offsets = text_bytes(texts)
    sizes = np.diff(offsets)
    char_classes = np.full(256, _LETTERS, np.uint8)
    char_classes[[byte for byte in range(128) if not chr(byte).islower()]] = _SIGNS
    char_classes[ord("A") : ord("Z") + 1], char_classes[ord("0") : ord("9") + 1] = (
        _CAPITALS,
        _DIGITS,
    )
    (
        char_classes[list(b" \t")],
        char_classes[list(b"\r\n")],
        char_classes[list(b".,")],
    ) = (_SPACES, _LINE_ENDS, _STOPS)
    class_freqs = _shares(char_classes[data], offsets, _LETTERS + 1)

    compress = zstandard.ZstdCompressor(level=1).compress
    compressed_sizes = np.array(
        [len(compress(data[start:end])) for start, end in pairwise(offsets)]
    )
    log_sizes = np.log1p(sizes) / 10
    category_freqs = _shares(
        categories.flatten().to_numpy(), categories.offsets, CATEGORY_BUCKETS
    )
    return np.column_stack(
        [
            category_freqs / 4,
            4 * class_freqs,
            log_sizes,
            log_sizes**2,
            np.log1p(class_freqs[:, _LINE_ENDS] * sizes) / 10,
            np.sqrt(class_freqs[:, _SIGNS]),
            np.log(compressed_sizes / (sizes + 10)),
        ]
    )


def _shares(codes: np.ndarray, offsets: np.ndarray, num_bins: int) -> np.ndarray:
    """Return the relative frequency of each code in ``range(num_bins)`` per segment of ``codes``."""
    sizes = np.diff(offsets)
    flat_indices = np.repeat(np.arange(len(sizes)) * num_bins, sizes) + codes
    counts = np.bincount(flat_indices, minlength=len(sizes) * num_bins).reshape(
        -1, num_bins
    )
    return counts / np.maximum(sizes, 1)[:, None]
