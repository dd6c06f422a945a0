"""Collinear chaining of the matches between two texts, and alignment along a chain.

Alignment is vectorized across chains, so each step is one array operation for all of them.
Words are stored as integer IDs in one array. ``pairs`` has one column per pair of spans to compare:
the start and length of the first span, then of the second. A wavefront (``front``) has the same
columns and one row per diagonal. It holds the furthest offset reached in the first span, or -1.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import count, pairwise

import numpy as np

from assetlife.llm.batches import sizes_to_offsets, concat_ranges, run_bounds

# Penalty for each word that a chain skips in either text. A matched word scores 1.
GAP_COST = 0.1

# X-drop threshold: an extension stops once it falls this many edits below its best score.
_DROP_EDITS = 4

# Approximate number of (start, end) combinations to evaluate per batch.
_COMBINATIONS = 1 << 16

Words = list[bytes]

# Consecutive seeds on one diagonal: the start in each text and the number of positions covered.
Fragment = tuple[int, int, int]

# Start and end in one text, start and end in the other, and the edit count between the two spans.
Alignment = tuple[int, int, int, int, int]


def find_best_chains(
    fragments: Sequence[Fragment], seed_words: int
) -> Iterator[list[Fragment]]:
    """Yield disjoint collinear chains of fragments, best first.

    The gap penalty is linear, so a fragment's best predecessor does not depend on the fragment's
    exact position. Fragments are swept along the first text, and a Fenwick tree over their end
    positions in the second finds the best eligible predecessor in logarithmic time.
    """
    ends = sorted({b_pos + size for _, b_pos, size in fragments})
    tree = [(-math.inf, -1)] * (len(ends) + 1)
    scores = [0.0] * len(fragments)
    predecessors = [-1] * len(fragments)
    events = [(a_pos, True, idx) for idx, (a_pos, _, _) in enumerate(fragments)]
    events += [
        (a_pos + size, False, idx) for idx, (a_pos, _, size) in enumerate(fragments)
    ]
    for _, is_start, idx in sorted(events):
        a_pos, b_pos, size = fragments[idx]
        if is_start:
            best = (GAP_COST * (a_pos + b_pos), -1)
            node = bisect_right(ends, b_pos)
            while node:
                best = max(best, tree[node])
                node = node & (node - 1)
            scores[idx] = best[0] - GAP_COST * (a_pos + b_pos) + size + seed_words - 1
            predecessors[idx] = best[1]
        else:
            entry = (scores[idx] + GAP_COST * (a_pos + b_pos + 2 * size), idx)
            node = bisect_left(ends, b_pos + size) + 1
            while node < len(tree):
                tree[node], node = max(tree[node], entry), node + (node & -node)

    visited = {-1}
    for idx in sorted(range(len(fragments)), key=lambda idx: -scores[idx]):
        chain = []
        while idx not in visited:
            visited.add(idx)
            chain.append(fragments[idx])
            idx = predecessors[idx]
        if chain:
            yield chain[::-1]


def align_chains(
    words: np.ndarray,
    bounds: np.ndarray,
    fragments: np.ndarray,
    lengths: np.ndarray,
    min_words: int,
    min_identity: float,
    max_extension: int,
) -> np.ndarray:
    """Find passages along the chains with at least ``min_words`` words and ``min_identity``.

    Fragments and the gaps between them are aligned by edit distance. A span that meets the identity
    threshold is extended by up to ``max_extension`` words per side, and one that yields no passage
    is split at its worst gap. An exact run through a fragment counts even if the chain switches to
    another diagonal.

    Args:
        words: The word IDs of all texts. No two chains share a position in this array.
        bounds: One column per chain: the start and end of its text, then those of its source.
        fragments: One column per ``Fragment``, with positions that index into ``words``.
        lengths: The number of consecutive fragments in each chain.

    Returns:
        One column per passage: its chain index, then its ``Alignment``.
    """
    # Append a reversed copy so that extending left becomes extending right from the mirrored index.
    words, mirror = np.append(words, words[::-1]), 2 * len(words)
    a_pos, b_pos, size = fragments
    chain = np.repeat(np.arange(len(lengths)), lengths)
    offsets = sizes_to_offsets(lengths)
    fragment_edits = _edit_distances(words, np.stack((a_pos, size, b_pos, size)))
    fragment_spans = np.stack(
        (chain, a_pos, a_pos + size, b_pos, b_pos + size, fragment_edits)
    )
    gap_idx = np.flatnonzero(chain[1:] == chain[:-1])
    gap_edits = np.zeros_like(fragment_edits)
    k = fragment_spans[2, gap_idx]
    m = fragment_spans[4, gap_idx]
    gap_pairs = np.stack((k, a_pos[gap_idx + 1] - k, m, b_pos[gap_idx + 1] - m))
    gap_edits[gap_idx] = _edit_distances(words, gap_pairs)
    cumulative_edits = sizes_to_offsets(fragment_edits + gap_edits)

    def get_flanks(spans: np.ndarray) -> np.ndarray:
        chain_idx, i, k, j, m, _ = spans
        start, end, source_start, source_end = bounds[:, chain_idx]
        left_flanks = mirror - i, i - start, mirror - j, j - source_start
        pairs = np.hstack((left_flanks, (k, end - k, m, source_end - m)))
        pairs[1::2] = np.minimum(pairs[1::2], max_extension)
        return pairs

    def extend_spans(spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sizes = spans[2] - spans[1]
        viable = sizes >= min_words
        flanks = get_flanks(spans[:, ~viable])
        viable[~viable] = _can_grow(
            sizes[~viable], words, flanks, min_words, min_identity
        )
        passages = spans.copy()
        candidates = spans[:, viable]
        left, right = np.hsplit(
            _extend_alignments(words, get_flanks(candidates), min_identity), 2
        )
        passages[:, viable] = _widen_alignments(candidates, left, right)
        # The best extension omits lower-identity ends, which a passage may need to reach min_words.
        short = np.flatnonzero(viable & (passages[2] - passages[1] < min_words))
        ends = _find_candidate_endpoints(
            words, get_flanks(spans[:, short]), min_words, min_identity
        )
        passages[:, short], identities = _select_best_endpoints(
            spans[:, short], *ends, min_words
        )
        viable[short] = identities >= min_identity
        return viable, passages[:, viable]

    results = [fragment_spans[:, :0]]
    first = offsets[:-1]
    last = offsets[1:] - 1
    while len(first):
        spans = fragment_spans[:, last]
        spans[1], spans[3] = a_pos[first], b_pos[first]
        spans[5] += cumulative_edits[last] - cumulative_edits[first]
        pending = _alignment_identity(spans) >= min_identity
        needs_split = ~pending & (first < last)
        # Defer extension until no span needs splitting, then extend all pending spans in one batch.
        if not needs_split.any():
            accepted, passages = extend_spans(spans[:, pending])
            results.append(passages)
            needs_split[pending] = ~accepted & (first < last)[pending]
            pending[:] = False
        worst = _find_worst_gaps(gap_edits, first[needs_split], last[needs_split])
        first = np.concatenate((first[pending], first[needs_split], worst + 1))
        last = np.concatenate((last[pending], worst, last[needs_split]))

    exact = fragment_spans[:, fragment_edits == 0]
    runs = _widen_alignments(
        exact,
        *np.hsplit(_initial_wavefront(words, get_flanks(exact)) * [[1], [1], [0]], 2),
    )
    return _add_uncovered_runs(
        np.hstack(results), runs[:, runs[2] - runs[1] >= min_words]
    )


def align_chain(
    a: Words,
    b: Words,
    chain: Sequence[Fragment],
    min_words: int,
    min_identity: float,
    max_extension: int,
) -> list[Alignment]:
    """Run ``align_chains`` on a single chain between two word lists."""
    bounds = np.array([[0], [len(a)], [len(a)], [len(a) + len(b)]])
    fragments = np.add(chain, (0, len(a), 0)).T
    lengths = np.array([len(chain)])
    params = min_words, min_identity, max_extension
    passages = align_chains(_encode_words(a, b), bounds, fragments, lengths, *params)
    return sorted(
        (i, k, j - len(a), m - len(a), n) for _, i, k, j, m, n in passages.T.tolist()
    )


def identity(
    words: np.ndarray, other_words: np.ndarray, edits: np.ndarray
) -> np.ndarray:
    """Return the sequence identity: the fraction of the longer span that needs no edit."""
    return 1 - edits / np.maximum(words, other_words)


def edit_distance(a: Words, b: Words) -> int:
    """Return the word-level Levenshtein distance between ``a`` and ``b``."""
    return _edit_distances(
        _encode_words(a, b), np.array([[0], [len(a)], [len(a)], [len(b)]])
    ).item()


def _encode_words(a: Words, b: Words) -> np.ndarray:
    """Encode both word lists as integer IDs, with a sentinel so that the array is never empty."""
    word_ids = {}
    return np.array(
        [word_ids.setdefault(word, len(word_ids)) for word in (*a, *b, None)], np.int32
    )


def _alignment_identity(spans: np.ndarray) -> np.ndarray:
    _, i, k, j, m, edits = spans
    return identity(k - i, m - j, edits)


def _widen_alignments(
    spans: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Apply left and right extensions, each given as a length per text and an edit count."""
    chain, i, k, j, m, edits = spans
    bounds = i - left[0], k + right[0], j - left[1], m + right[1]
    return np.stack((chain, *bounds, edits + left[2] + right[2]))


def _find_worst_gaps(
    gap_edits: np.ndarray, first: np.ndarray, last: np.ndarray
) -> np.ndarray:
    """Return the index of the fragment before the gap with the most edits in each fragment run.

    Ties go to the gap closest to the middle of the run.
    """
    idx = concat_ranges(first, last - first)
    run = np.repeat(np.arange(len(first)), last - first)
    center_dist = np.abs(4 * idx + 1 - 2 * (first + last)[run])
    return idx[
        np.lexsort((center_dist, -gap_edits[idx], run))[
            sizes_to_offsets(last - first)[:-1]
        ]
    ]


def _add_uncovered_runs(passages: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """Return the passages plus each run not contained in a passage or an earlier run."""
    passages = passages[:, np.argsort(passages[1])]
    max_ends = np.maximum.accumulate(np.append(0, passages[2]))
    runs = runs[:, runs[2] > max_ends[passages[1].searchsorted(runs[1], "right")]]
    uncovered, seen_by_chain = [], defaultdict(list)
    for idx, (chain, i, k) in enumerate(runs[:3].T.tolist()):
        if not any(start <= i and k <= end for start, end in seen_by_chain[chain]):
            seen_by_chain[chain].append((i, k))
            uncovered.append(idx)
    return np.hstack((passages, runs[:, uncovered]))


def _edit_distances(words: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Compute the edit distance of each pair of spans using furthest-reaching diagonals."""
    distances, active = np.zeros(pairs.shape[1], np.int64), np.arange(pairs.shape[1])
    front = _initial_wavefront(words, pairs)
    for edits in count():
        distances[active] = edits
        unfinished = ~(
            (front == pairs[1]) & (_diagonal_offsets(front) == pairs[3] - pairs[1])
        ).any(axis=0)
        if not unfinished.any():
            return distances
        active, pairs, front = (
            x.compress(unfinished, axis=-1) for x in (active, pairs, front)
        )
        front = _after_one_edit(front, words, pairs)


def _can_grow(
    sizes: np.ndarray,
    words: np.ndarray,
    sides: np.ndarray,
    min_words: int,
    min_identity: float,
) -> np.ndarray:
    """Check whether each short span's flanks have enough in-order matches to form a passage."""
    left, right = np.hsplit(_lcs_surpluses(words, sides, min_identity), 2)
    suffix_max = np.maximum.accumulate(right[::-1])[::-1]
    missing = np.clip(
        min_words - sizes - np.arange(len(right))[:, None], 0, len(right) - 1
    )
    surplus = left + np.take_along_axis(suffix_max, missing, axis=0)
    return surplus.max(axis=0) > -sizes * (1 - min_identity) - 1e-6


def _lcs_surpluses(
    words: np.ndarray, pairs: np.ndarray, min_identity: float
) -> np.ndarray:
    """Return the LCS length minus the required matches for each prefix of the first span.

    The longest common subsequence (LCS) is computed with bit vectors (Crochemore et al., 2001).
    Prefix lengths that exceed the span, which always include the last row, get negative infinity.
    """
    a, a_len, b, b_len = pairs
    steps = np.arange(b_len.max(initial=1))
    b_words = np.where(
        steps < b_len[:, None], words.take(b[:, None] + steps, mode="clip"), -1
    )
    limbs = -(-len(steps) // 64)
    equal = np.zeros((len(a), 64 * limbs), bool)
    unmatched = ~np.zeros((limbs, len(a)), np.uint64)
    lcs = np.zeros((a_len.max(initial=0) + 2, len(a)), np.int32)
    for pos in range(len(lcs) - 2):
        np.equal(
            b_words,
            words.take(a + pos, mode="clip")[:, None],
            out=equal[:, : len(steps)],
        )
        match_masks = np.packbits(equal, bitorder="little").view("<u8")
        carry = False
        for limb, bits in enumerate(unmatched):
            matches = bits & match_masks[limb::limbs]
            total = bits + matches + carry
            carry = (total < bits) | (carry & (total == bits))
            bits[:] = total | (bits - matches)
            lcs[pos + 1] += np.bitwise_count(~bits)
    lengths = np.arange(len(lcs))[:, None]
    return np.where(lengths <= a_len, lcs - min_identity * lengths, -np.inf)


def _find_candidate_endpoints(
    words: np.ndarray, pairs: np.ndarray, min_words: int, min_identity: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the lengths and edit counts of prefixes ending in a match, and their offsets by pair.

    A path is pruned once its excess edits exhaust the edit budget of a minimum-length passage.
    Each pair's candidates are ordered by edit count, then by the ``_edit_transitions`` that lead to
    their diagonal.
    """
    max_error_rate, active = 1 - min_identity, np.arange(pairs.shape[1])
    front, ranks = _initial_wavefront(words, pairs), np.zeros(
        (1, len(active)), np.int64
    )
    results = [active * [[1], [0], [0], [0], [0]]]
    for edits in count():
        b_front = front + _diagonal_offsets(front)
        last_words = (
            words.take(i - 1, mode="clip")
            for i in (pairs[0] + front, pairs[2] + b_front)
        )
        ends = np.nonzero((front > 0) & (b_front > 0) & np.equal(*last_words))
        costs = np.full(len(ends[1]), edits)
        results.append(
            np.stack((active[ends[1]], front[ends], b_front[ends], costs, ranks[ends]))
        )
        front = np.where(
            edits < max_error_rate * (np.maximum(front, b_front) + min_words), front, -1
        )
        if not (alive := front.max(axis=0) >= 0).any():
            break
        active, pairs, front, ranks = (
            x.compress(alive, -1) for x in (active, pairs, front, ranks)
        )
        # Each edit appends a base-3 digit to the rank, so renumber periodically to avoid overflow.
        shifted = 3 * (
            ranks.argsort(axis=0).argsort(axis=0) if edits % 25 == 24 else ranks
        )
        ranks = np.full((len(front) + 2, len(active)), 1 << 61)
        for digit, (rows, _, is_valid) in enumerate(_edit_transitions(front, pairs)):
            np.minimum(
                ranks[rows],
                np.where(is_valid, shifted + digit, 1 << 61),
                out=ranks[rows],
            )
        front = _after_one_edit(front, words, pairs)
    results = np.hstack(results)
    return results[1:4, np.lexsort(results[[4, 3, 0]])], sizes_to_offsets(
        np.bincount(results[0])
    )


def _select_best_endpoints(
    spans: np.ndarray, endpoints: np.ndarray, offsets: np.ndarray, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Extend each span to the highest-identity endpoints that give it at least ``min_words``.

    Ties go to the first combination. Returns the extended spans and their identities.
    """
    best = spans.copy()
    best_identities = np.zeros(spans.shape[1])
    (left_pos, right_pos), (n_left, n_right) = np.split(offsets[:-1], 2), np.split(
        np.diff(offsets), 2
    )
    counts = n_left * n_right
    for start, end in pairwise(
        run_bounds(sizes_to_offsets(counts)[:-1] // _COMBINATIONS)
    ):
        sizes = counts[start:end]
        idx, starts = (
            np.repeat(np.arange(start, end), sizes),
            sizes_to_offsets(sizes)[:-1],
        )
        left, right = np.divmod(concat_ranges(0, sizes), n_right[idx])
        left, right = (
            endpoints.take(x, axis=1)
            for x in (left_pos[idx] + left, right_pos[idx] + right)
        )
        widened = _widen_alignments(spans.take(idx, axis=1), left, right)
        identities = np.where(
            widened[2] - widened[1] >= min_words, _alignment_identity(widened), -np.inf
        )
        best_identities[start:end] = np.maximum.reduceat(identities, starts)
        best_idx = np.flatnonzero(identities == best_identities[idx])
        best[:, start:end] = widened[:, best_idx[best_idx.searchsorted(starts)]]
    return best, best_identities


def _extend_alignments(
    words: np.ndarray, pairs: np.ndarray, min_identity: float
) -> np.ndarray:
    """Return the prefix lengths and edit count of each pair's best X-drop extension.

    An extension's score is the number of edits that ``min_identity`` allows minus the number used.
    """
    max_error_rate, active = max(1 - min_identity, 1e-9), np.arange(pairs.shape[1])
    front, base = _initial_wavefront(words, pairs), pairs[3].max(initial=0) + 1
    best, (lengths, costs) = np.zeros(len(active)), np.zeros((2, len(active)), np.int64)
    for edits in count():
        b_front = front + _diagonal_offsets(front)
        scores = np.where(
            front >= 0, max_error_rate * np.minimum(front, b_front) - edits, -np.inf
        )
        top = scores.max(axis=0)
        longest = np.where(scores == top, front * base + b_front, -1).max(axis=0)
        improved = (top > best[active]) | (
            (top == best[active]) & (longest >= lengths[active])
        )
        changed = active[improved]
        best[changed], lengths[changed], costs[changed] = (
            top[improved],
            longest[improved],
            edits,
        )
        front = np.where(scores > best[active] - _DROP_EDITS, front, -1)
        if not (alive := front.max(axis=0) >= 0).any():
            return np.stack((*np.divmod(lengths, base), costs))
        active, pairs, front = (
            x.compress(alive, axis=-1) for x in (active, pairs, front)
        )
        front = _after_one_edit(front, words, pairs)


def _diagonal_offsets(front: np.ndarray) -> np.ndarray:
    return np.arange(len(front), dtype=np.int32)[:, None] - len(front) // 2


def _edit_transitions(
    front: np.ndarray, pairs: np.ndarray
) -> list[tuple[slice, int, np.ndarray]]:
    """Return (next wavefront rows, step, valid mask) for substitution, deletion and insertion."""
    delete = (front >= 0) & (front < pairs[1])
    insert = (front >= 0) & (front + _diagonal_offsets(front) < pairs[3])
    return [
        (np.s_[1:-1], 1, delete & insert),
        (np.s_[:-2], 1, delete),
        (np.s_[2:], 0, insert),
    ]


def _initial_wavefront(words: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    return _extend_wavefront(np.zeros((1, pairs.shape[1]), np.int32), words, pairs)


def _after_one_edit(
    front: np.ndarray, words: np.ndarray, pairs: np.ndarray
) -> np.ndarray:
    next_front = np.full((len(front) + 2, front.shape[1]), -1, np.int32)
    for rows, step, is_valid in _edit_transitions(front, pairs):
        np.maximum(
            next_front[rows], (front + (step + 1)) * is_valid - 1, out=next_front[rows]
        )
    return _extend_wavefront(next_front, words, pairs)


def _extend_wavefront(
    front: np.ndarray, words: np.ndarray, pairs: np.ndarray
) -> np.ndarray:
    """Advance the wavefront in place over matching words, comparing increasingly large windows."""
    a, a_len, b, b_len = pairs
    a_pos, b_pos = a + front, b + (front + _diagonal_offsets(front))
    cells = np.flatnonzero(
        words.take(a_pos, mode="clip") == words.take(b_pos, mode="clip")
    )
    cells, width = cells[front.take(cells) >= 0], 4
    a_pos, b_pos, pair = a_pos.take(cells), b_pos.take(cells), cells % front.shape[1]
    remaining = np.minimum((a + a_len)[pair] - a_pos, (b + b_len)[pair] - b_pos)
    while len(cells):
        steps, equal = np.arange(width), np.zeros((len(cells), width + 1), bool)
        a_words, b_words = (
            words.take(pos[:, None] + steps, mode="clip") for pos in (a_pos, b_pos)
        )
        equal[:, :width] = a_words == b_words
        match_len = np.minimum(equal.argmin(axis=1), remaining)
        front.ravel()[cells] += match_len
        active = np.flatnonzero(match_len == width)
        cells, a_pos, b_pos, remaining = (
            cells[active],
            a_pos[active] + width,
            b_pos[active] + width,
            remaining[active] - width,
        )
        width = min(4 * width, 1024)
    return front
