"""Seed generation and match chaining for repeated-passage detection.

Each match is a row of (seed position, source document, position in the source).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from assetlife.llm.batches import (
    binary_array,
    ngram_hashes,
    list_array,
    splitmix64,
    sizes_to_offsets,
    concat_ranges,
    run_bounds,
    text_bytes,
)
from assetlife.llm.chaining import Fragment, find_best_chains
from assetlife.llm.words import TokenizedTexts

# Longer seeds and wider windows give diminishing returns.
_MOST_SEED_WORDS, _WIDEST_WINDOW = 8, 8

# Rows per bigram lookup table, chosen so that the table fits in the CPU cache.
_MARKED_ROWS = 16


@dataclass(frozen=True)
class PassageSearchConfig:
    """Match thresholds and seeding parameters for repeated-passage search.

    Attributes:
        min_identity: Minimum identity, defined as one minus the edits per word.
        seed_words: Number of words in a k-mer.
        seed_window: Minimizer window size: each run of this many k-mers contains a seed. The
            defaults for this and ``seed_words`` guarantee that every passage retains a seed,
            regardless of where its edits fall.
        max_gap: Maximum number of words a passage may extend past a seed without another seed.
    """

    min_words: int = 50
    min_identity: float = 0.8
    seed_words: int | None = None
    seed_window: int | None = None
    max_gap: int = 64

    def __post_init__(self) -> None:
        if not 0 < self.min_identity <= 1:
            raise ValueError("an identity must be above 0 and at most 1")
        intact_length = sum(
            self.intact_runs(n) > 0 for n in range(1, self.min_words + 1)
        )
        if self.seed_words is None:
            object.__setattr__(self, "seed_words", min(intact_length, _MOST_SEED_WORDS))
        if self.seed_window is None:
            window = min(max(intact_length - self.seed_words + 1, 1), _WIDEST_WINDOW)
            object.__setattr__(self, "seed_window", window)
        if (
            min(self.seed_words, self.seed_window) < 1
            or self.max_gap < self.seed_window
        ):
            raise ValueError(
                "seeds need a word and a window, and a gap must span a window"
            )
        if self.min_words < self.seed_words + self.seed_window - 1:
            raise ValueError("a passage must be long enough to hold a window of seeds")

    @property
    def reach(self) -> int:
        """Maximum distance an alignment may extend past either end of its chain."""
        return max(self.max_gap, self.min_words) + self.seed_words

    @cached_property
    def stride(self) -> int:
        """Maximum distance between consecutive matches in a fragment."""
        return max(self.seed_words, self.seed_window)

    @cached_property
    def least_seeds(self) -> int:
        """Minimum number of seeds that any passage shares with its source."""
        num_windows = self.intact_runs(self.seed_words + self.seed_window - 1)
        return math.ceil(num_windows / self.seed_window)

    def intact_runs(self, n: int) -> int:
        """Return the minimum number of unedited n-grams in a passage. Each edit breaks ``n``."""
        return min(
            size - n + 1 - n * math.floor(size * (1 - self.min_identity) + 1e-9)
            for size in range(self.min_words, 2 * self.min_words + 1)
        )


def minimizer_seeds(
    chunk: pa.RecordBatch, search: PassageSearchConfig, turn: int = 0, turns: int = 1
) -> pa.RecordBatch:
    """Return the minimizers (k-mers with the smallest hash in a window) and their word positions.

    A seed that repeats within a document also gets a distinct hash for each repeat, so copies of
    a repetitive text match along their whole length. Seeds are hash-partitioned into ``turns``
    passes, and only those for pass ``turn`` are generated.
    """
    texts = TokenizedTexts.of(chunk["text"])
    word_hashes = texts.hashes()
    offsets = texts.offsets
    window = search.seed_window
    lengths = np.diff(offsets)
    span = search.seed_words + window - 1
    kmers = ngram_hashes(np.pad(word_hashes, (0, span - 1)), search.seed_words)
    is_seed = np.ones(len(word_hashes), bool)
    tail_lengths = np.minimum(lengths, span - 1)
    is_seed[concat_ranges(offsets[1:] - tail_lengths, tail_lengths)] = False

    def reduce_windows(ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        return reduce(
            ufunc, (values[shift : shift + len(word_hashes)] for shift in range(window))
        )

    if window > 1:
        minima = reduce_windows(np.minimum, kmers) * is_seed
        is_seed = (
            reduce_windows(np.maximum, np.pad(minima, (window - 1, 0)))
            == kmers[: len(word_hashes)]
        )
    kmers = kmers[: len(word_hashes)].view(np.int64)
    selected = np.flatnonzero(is_seed & (kmers - kmers // turns * turns == turn))
    kmers = kmers.take(selected)
    rows = np.repeat(np.arange(len(chunk)), np.diff(selected.searchsorted(offsets)))
    if window > 1:
        # In a run of identical k-mers (e.g. a single repeated word), one per window is enough.
        bounds = run_bounds(kmers, selected - np.arange(len(selected)), rows)
        keep_mask = concat_ranges(0, np.diff(bounds)) % window == 0
        keep_mask[bounds[1:] - 1] = True
        selected = selected[keep_mask]
        kmers = kmers[keep_mask]
        rows = rows[keep_mask]

    keys = pd.Series(kmers + rows)
    duplicates = np.flatnonzero(keys.duplicated())
    seeds = kmers.copy()
    duplicate_keys = keys.iloc[duplicates]
    seeds[duplicates] += turns * (
        duplicate_keys.groupby(duplicate_keys, sort=False).cumcount().to_numpy() + 1
    )
    positions = (selected - offsets[rows]).astype(np.int32)
    return pa.record_batch(
        {
            "seed": np.append(seeds, kmers[duplicates]),
            "doc_id": chunk["doc_id"].take(np.append(rows, rows[duplicates])),
            "at": np.append(positions, positions[duplicates]),
        }
    )


def find_unresolved_starts(
    matches: np.ndarray, search: PassageSearchConfig
) -> np.ndarray:
    """Return starts of candidate passages that match in every window but fit no single fragment."""
    positions = matches[:, 0]
    window = search.seed_window
    last_offset = search.min_words - search.seed_words
    gaps = np.flatnonzero(positions[1:] - positions[:-1] > window)
    # In a run of a single repeated word, the first k-mer may be the only unmatched one.
    run_starts = np.maximum(
        np.concatenate((positions[:1], positions[gaps + 1])) - window, 0
    )
    run_ends = np.concatenate((positions[gaps], positions[-1:])) + (
        window - last_offset
    )
    if not len(long_runs := np.flatnonzero(run_starts < run_ends)):
        return long_runs
    is_candidate = np.zeros(positions[-1] + 1, bool)
    for run in long_runs:
        is_candidate[run_starts[run] : run_ends[run]] = True
    fragments = _merge_into_fragments(matches, search)
    for doc_pos, _, _, size in fragments[fragments[:, 3] > last_offset].tolist():
        is_candidate[doc_pos : doc_pos + size - last_offset] = False
    return np.flatnonzero(is_candidate)


def passage_seeds(chunk: pa.RecordBatch, search: PassageSearchConfig) -> pa.RecordBatch:
    """Return the passage-length k-mers beginning at each text's ``starts``."""
    texts = TokenizedTexts.of(chunk["text"])
    word_hashes = texts.hashes()
    offsets = texts.offsets
    positions = chunk["starts"].flatten().to_numpy()
    rows = np.repeat(np.arange(len(chunk)), chunk["starts"].value_lengths())
    in_bounds = positions + search.min_words <= np.diff(offsets)[rows]
    rows = rows[in_bounds]
    positions = positions[in_bounds]
    seeds = ngram_hashes(word_hashes, search.min_words)[offsets[rows] + positions].view(
        np.int64
    )
    return pa.record_batch(
        {
            "seed": seeds,
            "doc_id": chunk["doc_id"].take(rows),
            "at": positions.astype(np.int32),
        }
    )


def linked_seeds(chunk: pa.RecordBatch, search: PassageSearchConfig) -> pa.RecordBatch:
    """Build composite seeds from two or more ``matches`` not found together in a single source.

    Each match outside an exact passage starts a chain of links to later matches, spanning one
    passage length. It is also paired directly with distant matches. Links are selected by hash,
    so a text and its edited copy select the same links unless an edit affects the selected match.
    A text containing only some of the linked parts does not produce the seed.
    """
    link_window = max(search.min_words // 3, search.seed_window)
    doc_pos, source, source_pos = chunk["matches"].flatten().to_numpy().reshape(-1, 3).T
    rows = np.repeat(
        np.arange(len(chunk)), chunk["matches"].value_lengths().to_numpy() // 3
    )
    positions = (rows << 32) + doc_pos
    fragments = _merge_into_fragments(
        np.column_stack((positions, source, source_pos)), search
    )
    exact_starts, _, _, sizes = fragments[
        fragments[:, 3] + search.seed_words > search.min_words
    ].T

    distinct = run_bounds(positions)[:-1]
    doc_pos, source, source_pos, rows, positions = (
        x[distinct] for x in (doc_pos, source, source_pos, rows, positions)
    )
    covered_ends = np.maximum.accumulate(np.append(0, exact_starts + sizes))
    is_uncovered = (
        positions >= covered_ends[exact_starts.searchsorted(positions, "right")]
    )
    diagonal = source_pos - doc_pos
    # Identify each k-mer by the location of its first occurrence.
    kmer_ids = splitmix64(
        splitmix64(source.astype(np.uint64)) + source_pos.astype(np.uint64)
    )

    gaps = np.minimum(np.diff(positions, prepend=-1), search.reach)
    slots = gaps.cumsum() - 1
    slot_to_match = np.arange(len(positions) + 1, dtype=np.int32).repeat(
        np.append(gaps, search.reach)
    )

    def find_next_matches(match_indices: np.ndarray, min_distance: int) -> np.ndarray:
        return (
            slot_to_match[min_distance:].take(slots.take(match_indices)).astype(np.intp)
        )

    def select_links(
        seed: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        # Sort by candidate count so that the active ranges always form a contiguous slice.
        max_count = (high - low).max(initial=0)
        order = np.argsort(
            (high - low).astype(np.min_scalar_type(max_count)), kind="stable"
        )
        counts = (high - low).take(order)
        low = low.take(order)
        salt = splitmix64(seed.take(order) + 1)
        min_hashes = splitmix64(salt + kmer_ids.take(low))
        best_offsets = np.zeros(len(low), np.min_scalar_type(max_count))
        for offset in np.arange(1, max_count, dtype=best_offsets.dtype):
            active = np.s_[counts.searchsorted(int(offset), "right") :]
            hashes = splitmix64(salt[active] + kmer_ids[offset:].take(low[active]))
            np.maximum(
                best_offsets[active],
                (hashes < min_hashes[active]) * offset,
                out=best_offsets[active],
            )
            np.minimum(min_hashes[active], hashes, out=min_hashes[active])
        selected = np.empty_like(low)
        seed = np.empty_like(min_hashes)
        selected[order], seed[order] = low + best_offsets, min_hashes
        return selected, seed

    def differ_in_alignment(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (source[left] != source[right]) | (diagonal[left] != diagonal[right])

    first = last = np.flatnonzero(is_uncovered)
    seeds, starts = [kmer_ids[:0]], [first[:0]]
    for min_distance, max_distance in pairwise(
        range(search.min_words // 2, search.reach, 2 * search.stride)
    ):
        low, high = find_next_matches(first, min_distance), find_next_matches(
            first, max_distance
        )
        start, low, high = (values[low < high] for values in (first, low, high))
        end, seed = select_links(kmer_ids[start], low, high)
        spans_alignments = differ_in_alignment(start, end)
        seeds.append(seed[spans_alignments])
        starts.append(start[spans_alignments])

    seed, spans_alignments = kmer_ids[first], np.zeros(len(first), bool)
    while len(first):
        low = find_next_matches(last, search.seed_words)
        next_pos = positions[np.minimum(low, len(positions) - 1)]
        can_extend = (low < len(positions)) & (
            next_pos - positions[last] <= search.max_gap
        )
        can_extend &= (
            positions[last] - positions[first] + search.seed_words < search.min_words
        )
        first, seed, spans_alignments, low = (
            values[can_extend] for values in (first, seed, spans_alignments, low)
        )
        last, seed = select_links(seed, low, find_next_matches(low, link_window))
        spans_alignments |= differ_in_alignment(first, last)
        seeds.append(seed[spans_alignments])
        starts.append(first[spans_alignments])

    starts = np.concatenate(starts)
    return pa.record_batch(
        {
            "seed": np.concatenate(seeds).view(np.int64),
            "doc_id": chunk["doc_id"].take(rows[starts]),
            "at": doc_pos[starts].astype(np.int32),
        }
    )


def chain_documents(
    chunk: pa.RecordBatch, search: PassageSearchConfig
) -> pa.RecordBatch:
    """Chain each document's ``matches`` and return the numbered candidates for alignment.

    A single match qualifies, unless too few seeds within its reach could occur in its source to
    form a passage. A chain is dropped if its alignment could not extend past a single longer
    fragment. Chains are split at gaps where the alignments from either side could not meet.
    """
    doc_pos, source, source_pos = chunk["matches"].flatten().to_numpy().reshape(-1, 3).T
    rows = np.repeat(
        np.arange(len(chunk)), chunk["matches"].value_lengths().to_numpy() // 3
    )
    positions, earlier_matches = (rows << 32) + doc_pos, np.flatnonzero(
        source < chunk["doc_id"].to_numpy()[rows]
    )
    earlier_matches = earlier_matches[
        np.argsort(positions[earlier_matches], kind="stable")
    ]
    positions, source, source_pos = (
        values[earlier_matches] for values in (positions, source, source_pos)
    )
    unchained = _merge_into_fragments(
        np.column_stack((positions, source, source_pos)), search
    )
    sources, lengths, fragments = _chain_fragments(unchained, search)

    offsets, (fragment_pos, _, size) = sizes_to_offsets(lengths), fragments.T
    starts = fragment_pos[offsets[:-1]]
    ends = (fragment_pos + size)[offsets[1:] - 1]
    long_indices = np.flatnonzero(size > 2 * search.reach)
    long_indices = long_indices[np.argsort(fragment_pos[long_indices])]
    covered_ends = np.maximum.accumulate(
        np.append(0, fragment_pos[long_indices] + size[long_indices] - search.reach)
    )
    selected = np.flatnonzero(
        ends
        > covered_ends[
            fragment_pos[long_indices].searchsorted(starts - search.reach, "right")
        ]
    )
    selected = selected[np.argsort(starts[selected], kind="stable")]
    low, high = positions.searchsorted(
        [starts[selected] - search.reach, ends[selected] + search.reach]
    )
    # A seed matched to an earlier document may also occur in this source.
    selected = selected[
        _meets_min_count(source, low, high, sources[selected], search.least_seeds)
    ]

    rows = starts[selected] >> 32
    fragments = fragments[concat_ranges(offsets[selected], lengths[selected])]
    fragments = (fragments & 0xFFFFFFFF).astype(np.int32)
    triples = list_array(fragments.ravel(), np.arange(0, fragments.size + 1, 3))
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"].take(rows),
            "chain": concat_ranges(0, np.bincount(rows)).astype(np.int32),
            "source": sources[selected],
            "fragments": list_array(triples, sizes_to_offsets(lengths[selected])),
        }
    )


def word_prints(chunk: pa.RecordBatch) -> pa.RecordBatch:
    """Encode each text as a sequence of one-byte word fingerprints."""
    texts = TokenizedTexts.of(chunk["text"])
    fingerprints = binary_array(texts.hashes().astype(np.uint8), texts.offsets)
    return pa.record_batch({"holder": chunk["doc_id"], "prints": fingerprints})


def has_enough_shared_bigrams(
    doc_fingerprints: pa.Array,
    source_fingerprints: pa.Array,
    search: PassageSearchConfig,
) -> np.ndarray:
    """Return, per row, whether the word fingerprints share enough bigrams to contain a passage."""

    def build_bigram_keys(
        fingerprints: pa.Array, sentinel: int
    ) -> tuple[np.ndarray, np.ndarray]:
        codes, offsets = text_bytes(fingerprints)
        keys = np.repeat(
            np.arange(len(fingerprints)) % _MARKED_ROWS << 16, np.diff(offsets)
        )
        keys[:-1] += codes[1:].astype(np.uint16) << 8 | codes[:-1]
        keys[offsets[offsets > 0] - 1] = sentinel
        return keys, offsets

    (doc_keys, offsets), (source_keys, source_offsets) = build_bigram_keys(
        doc_fingerprints, -1
    ), build_bigram_keys(source_fingerprints, -2)
    lookup = np.zeros((_MARKED_ROWS << 16) + 2, bool)
    is_shared = np.empty(len(doc_keys), bool)
    for start, end in pairwise(
        [*range(0, len(doc_fingerprints), _MARKED_ROWS), len(doc_fingerprints)]
    ):
        block_keys = source_keys[source_offsets[start] : source_offsets[end]]
        lookup[block_keys] = True
        is_shared[offsets[start] : offsets[end]] = lookup.take(
            doc_keys[offsets[start] : offsets[end]]
        )
        lookup[block_keys] = False
    return np.diff(
        np.flatnonzero(is_shared).searchsorted(offsets)
    ) >= search.intact_runs(2)


def _chain_fragments(
    unchained: np.ndarray, search: PassageSearchConfig
) -> tuple[np.ndarray, ...]:
    """Return each chain's source and fragment count, plus all chained fragments as rows."""
    unchained = unchained[np.argsort(unchained[:, 1], kind="stable")]
    (doc_pos, source, source_pos, size), fragments = (
        unchained.T,
        unchained[:, [0, 2, 3]],
    )
    bounds = run_bounds(source, doc_pos >> 32)
    counts = np.diff(bounds)
    doc_gap, source_gap = (pos[1:] - (pos + size)[:-1] for pos in (doc_pos, source_pos))
    # Most fragments are too far from any other fragment of the same source to be chained.
    is_close = np.append(doc_gap <= 2 * search.reach, False)
    pair_starts = bounds[:-1][counts == 2]
    is_close[pair_starts] &= (source_gap[pair_starts] >= 0) & (
        source_gap[pair_starts] <= 2 * search.reach
    )
    is_close[bounds[1:] - 1] = False
    needs_chaining = np.diff(sizes_to_offsets(is_close)[bounds]) > 0
    is_isolated = ~needs_chaining.repeat(counts)

    group_starts, lengths, chained = [], [], []
    for start, end in zip(
        bounds[:-1][needs_chaining].tolist(), bounds[1:][needs_chaining].tolist()
    ):
        for chain in _split_chains_at_gaps(
            sorted(map(tuple, fragments[start:end].tolist())), search
        ):
            group_starts.append(start)
            lengths.append(len(chain))
            chained += chain
    return (
        np.append(source[is_isolated], source[group_starts]),
        np.append(np.ones(is_isolated.sum(), np.int64), np.array(lengths, np.int64)),
        np.vstack((fragments[is_isolated], np.array(chained, np.int64).reshape(-1, 3))),
    )


def _split_chains_at_gaps(
    fragments: list[Fragment], search: PassageSearchConfig
) -> Iterator[list[Fragment]]:
    """Yield the chains of one source's fragments, split at gaps no alignment could bridge."""
    row_offset = fragments[0][0] >> 32 << 32
    fragments = [
        (doc_pos - row_offset, source_pos, size)
        for doc_pos, source_pos, size in fragments
    ]
    for chain in find_best_chains(
        _downsample_repeated_fragments(fragments, search), search.seed_words
    ):
        subchain = []
        for prev, (doc_pos, source_pos, size) in zip([None, *chain], chain):
            if (
                prev
                and max(doc_pos - prev[0], source_pos - prev[1]) - prev[2]
                > 2 * search.reach
            ):
                yield subchain
                subchain = []
            subchain.append((doc_pos + row_offset, source_pos, size))
        yield subchain


def _meets_min_count(
    values: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    limits: np.ndarray,
    min_count: int,
) -> np.ndarray:
    """Return whether each range has at least ``min_count`` values at or below its limit."""
    counts = np.zeros(len(low), np.int64)
    active = np.flatnonzero(high - low >= min_count)
    offsets = np.arange(8)[:, None]
    while len(active):
        indices = low[active] + offsets
        within_limit = (values.take(indices, mode="clip") <= limits[active]) & (
            indices < high[active]
        )
        counts[active] += within_limit.sum(axis=0, dtype=np.uint8)
        active = active[(counts[active] < min_count) & (indices[-1] + 1 < high[active])]
        offsets = offsets + 8
    return counts >= min_count


def _downsample_repeated_fragments(
    fragments: list[Fragment], search: PassageSearchConfig
) -> list[Fragment]:
    """For fragments repeated at every word, keep the first, last, and one per passage length."""
    remaining_repeats = {}
    for doc_pos, source_pos, size in reversed(fragments):
        remaining_repeats[doc_pos, source_pos, size] = (
            remaining_repeats.get((doc_pos + 1, source_pos, size), -1) + 1
        )
    return [
        (doc_pos, source_pos, size)
        for (doc_pos, source_pos, size), count in reversed(remaining_repeats.items())
        if not count
        or (doc_pos - 1, source_pos, size) not in remaining_repeats
        or (count + size + search.seed_words - 1) % search.min_words == 0
    ]


def _merge_into_fragments(
    matches: np.ndarray, search: PassageSearchConfig
) -> np.ndarray:
    """Merge matches that share a source and diagonal and are at most one stride apart.

    Return one row per fragment, holding its first match and its size, in input order.
    """
    doc_pos, source, source_pos = matches.T
    order = np.lexsort((diagonal := source_pos - doc_pos, source))
    doc_pos = doc_pos[order]
    source = source[order]
    diagonal = diagonal[order]
    is_boundary = np.ones(len(order) + 1, bool)
    is_boundary[1:-1] = (source[1:] != source[:-1]) | (diagonal[1:] != diagonal[:-1])
    is_boundary[1:-1] |= doc_pos[1:] - doc_pos[:-1] > search.stride
    sizes = np.zeros(len(order), np.int64)
    sizes[order[is_boundary[:-1]]] = (
        doc_pos[is_boundary[1:]] - doc_pos[is_boundary[:-1]] + 1
    )
    return np.column_stack((matches, sizes))[sizes > 0]
