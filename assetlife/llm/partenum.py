"""Shingle sets and their PartEnum signatures (Arasu, Ganti and Kaushik, VLDB 2006).

Similar sets have similar sizes and a small Hamming distance. Sizes are therefore divided into
bands, and each set gets signatures for its own band and the next, so a similar pair is matched in
the band of the larger set.

For each band, the shingle domain is partitioned into groups, and each group into parts. A signature
hashes the shingles of a set that fall in one subset of a group's parts, and all subsets that omit a
fixed number of parts are enumerated. There are enough groups that the differences between similar
sets cannot affect every signature, so a known minimum number must match.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa

from assetlife.llm.batches import (
    ngram_hashes,
    splitmix64,
    sizes_to_offsets,
    concat_ranges,
    select,
    word_hashes,
)

# Offsets from a set's own size band to the bands it gets signatures for.
BAND_STEPS = (0, 1)

# Extra groups beyond the required minimum. They raise the number of signatures that must match,
# and if k must match, a set's k - 1 most frequent signatures can be skipped.
_SURPLUS_FACTOR, _SURPLUS_GROUPS = 1.2, 8


@dataclass(frozen=True)
class PartEnum:
    """A signature scheme for a Jaccard threshold.

    Attributes:
        parts: Number of parts per group.
        left_out: Number of parts omitted from each subset.
    """

    threshold: Fraction
    parts: int = 3
    left_out: int = 1

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 <= self.left_out < self.parts):
            raise ValueError(
                "the threshold must lie in (0, 1], and a subset must hold a part"
            )

    @property
    def subsets(self) -> list[tuple[int, ...]]:
        return list(combinations(range(self.parts), self.parts - self.left_out))

    def signature_counts(self, sizes: np.ndarray, step: int) -> np.ndarray:
        return self._layout(sizes, step)[1] * len(self.subsets)

    def least_shared(self, sizes: np.ndarray, step: int) -> np.ndarray:
        """Return the minimum number of signatures each set shares with any match in this band.

        The worst case is when differing elements are spread evenly across groups and parts.
        """
        _, group_counts, max_distances = self._layout(sizes, step)
        diffs_per_group, remainder = np.divmod(
            max_distances, np.maximum(group_counts, 1)
        )
        subset_size = self.parts - self.left_out
        unaffected_counts = np.array(
            [
                math.comb(self.parts - n_affected, subset_size)
                for n_affected in range(self.parts + 1)
            ]
        )
        shared = (group_counts - remainder) * unaffected_counts.take(
            diffs_per_group, mode="clip"
        )
        return np.maximum(
            shared
            + remainder * unaffected_counts.take(diffs_per_group + 1, mode="clip"),
            1,
        )

    def sign(
        self, shingles: np.ndarray, offsets: np.ndarray, step: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute signatures for a batch of sets, returning a flat array and per-set offsets."""
        sizes = np.diff(offsets)
        upper_bounds, group_counts, _ = self._layout(sizes, step)
        part_counts = np.repeat(group_counts * self.parts, sizes)
        part_offsets = np.repeat(
            sizes_to_offsets(group_counts)[:-1] * self.parts, sizes
        )
        part_indices = part_offsets + (
            (shingles >> 33).view(np.int64) * part_counts >> 31
        )

        part_hashes = np.zeros((group_counts.sum(), self.parts), np.uint64)
        np.add.at(
            part_hashes.ravel(),
            part_indices[part_counts > 0],
            shingles[part_counts > 0],
        )
        group_seeds = splitmix64(
            (
                np.repeat(upper_bounds, group_counts) << 32
                | concat_ranges(0, group_counts)
            ).view(np.uint64)
        )
        signatures = np.empty((len(group_seeds), len(self.subsets)), np.uint64)
        for index, subset in enumerate(self.subsets):
            signatures[:, index] = splitmix64(
                sum((part_hashes[:, p] for p in subset), group_seeds + index)
            )
        return signatures.ravel(), sizes_to_offsets(group_counts) * len(self.subsets)

    def _layout(
        self, sizes: np.ndarray, step: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each set's band upper bound, group count and maximum Hamming distance to a match.

        A set gets no groups in a band where it can have no match other than an identical set.
        """
        numerator, denominator = self.threshold.as_integer_ratio()
        band_limits = [0]
        while len(band_limits) < 2 or band_limits[-2] < sizes.max(initial=0):
            band_limits.append((band_limits[-1] + 1) * denominator // numerator)
        band_limits = np.array(band_limits)
        bands = np.searchsorted(band_limits, sizes) + step
        upper_bounds = band_limits[bands]
        max_match_sizes = np.minimum(upper_bounds, sizes * denominator // numerator)
        max_distances = (
            (sizes + max_match_sizes)
            * (denominator - numerator)
            // (denominator + numerator)
        )
        min_groups = (
            2 * upper_bounds * (denominator - numerator) // (denominator + numerator)
            + 1
        ) / (self.left_out + 1)
        group_counts = (
            np.ceil(_SURPLUS_FACTOR * min_groups).astype(np.int64) + _SURPLUS_GROUPS
        )
        return (
            upper_bounds,
            group_counts
            * ((max_distances > 0) & (max_match_sizes > band_limits[bands - 1])),
            max_distances,
        )


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct 64-bit shingle hashes as a flat array and per-text offsets.

    A text with fewer than ``shingle_words`` words yields one shingle, or none if it has no words.
    """
    words, word_offsets = word_hashes(texts)
    word_counts = np.diff(word_offsets)
    padding = np.where(word_counts > 0, np.maximum(shingle_words - word_counts, 0), 0)
    words = np.insert(words, np.repeat(word_offsets[1:], padding), 0)
    shingle_counts = np.maximum(word_counts + padding - shingle_words + 1, 0)
    shingles = ngram_hashes(words, shingle_words)[
        concat_ranges(sizes_to_offsets(word_counts + padding)[:-1], shingle_counts)
    ]

    offsets = sizes_to_offsets(shingle_counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first_occurrence = np.ones(len(shingles) + 1, bool)
    is_first_occurrence[1:-1] = shingles[1:] != shingles[:-1]
    is_first_occurrence[offsets] = True
    return select(shingles, offsets, is_first_occurrence[:-1])
