"""Estimate the guesses needed to crack a password from its minimum-cost pattern segmentation.

Costs are base-10 logarithms of guess counts, so segment costs are additive and dynamic programming
over character positions finds the minimum (based on Wheeler, USENIX Security 2016).
"""

from __future__ import annotations

import math
import re
import string
from collections import defaultdict
from collections.abc import Iterator, Mapping

# Each segment adds a cost for guessing its pattern type; a brute-force character takes ten guesses.
SEGMENT_COST = 0.5
CHARACTER_COST = 1.0

SHORTEST_WORD, LONGEST_WORD = 3, 24
_MAX_REPEAT_UNIT_LENGTH = 32

# Maps uppercase letters and common leetspeak substitutions to lowercase letters.
_LEET_TRANSLATION = str.maketrans(
    string.ascii_uppercase + "013457@$!", string.ascii_lowercase + "oieastasi"
)

# US keyboard rows as (unshifted, shifted), each offset half a key to the right of the row above.
_KEYBOARD_ROWS = (
    ("1234567890-=", "!@#$%^&*()_+"),
    ("qwertyuiop[]", "QWERTYUIOP{}"),
    ("asdfghjkl;'", 'ASDFGHJKL:"'),
    ("zxcvbnm,./", "ZXCVBNM<>?"),
)
_KEY_POSITIONS = {
    key: (row, column)
    for row, layers in enumerate(_KEYBOARD_ROWS)
    for layer in layers
    for column, key in enumerate(layer)
}
_ADJACENT_KEY_OFFSETS = frozenset({(0, -1), (0, 1), (-1, 0), (-1, 1), (1, -1), (1, 0)})

_DAY = r"(?:0[1-9]|[12]\d|3[01])"
_MONTH = r"(?:0[1-9]|1[0-2])"
_YEAR = r"(?:19|20)\d\d"
_YEAR_COUNT = 200
_DATE_PATTERNS = [(re.compile(f"(?=({_YEAR}))", re.ASCII), math.log10(_YEAR_COUNT))] + [
    (
        re.compile(rf"(?=({a}([-./_]?){b}\2{c}))", re.ASCII),
        math.log10(366 * _YEAR_COUNT),
    )
    for year in (_YEAR, r"\d\d")
    for a, b, c in ((year, _MONTH, _DAY), (_DAY, _MONTH, year), (_MONTH, _DAY, year))
]

Segment = tuple[int, int, str, float]


def estimate_guess_cost(
    value: str, word_ranks: Mapping[str, int]
) -> tuple[float, list[str]]:
    """Return the minimum cost of ``value`` and the ordered patterns of its optimal segmentation.

    Runs in time linear in the length of ``value``. Ties resolve to brute force.
    """
    segments_by_end = defaultdict(list)
    for start, end, pattern, cost in find_pattern_segments(value, word_ranks):
        segments_by_end[end].append((start, pattern, cost))

    best = [(0.0, 0, "")]
    brute_cost, brute_start = math.inf, 0
    for end in range(1, len(value) + 1):
        # Extend the current brute-force span, or start a new one after the best prefix.
        brute_cost, brute_start = min(
            (brute_cost, brute_start), (best[-1][0] + SEGMENT_COST, end - 1)
        )
        brute_cost += CHARACTER_COST
        candidates = [(brute_cost, brute_start, "brute_force")]
        for start, pattern, cost in segments_by_end.get(end, ()):
            candidates.append((best[start][0] + SEGMENT_COST + cost, start, pattern))
        best.append(min(candidates, key=lambda candidate: candidate[0]))

    patterns, end = [], len(value)
    while end:
        _, end, pattern = best[end]
        patterns.append(pattern)
    return best[-1][0], patterns[::-1]


def find_pattern_segments(
    value: str, word_ranks: Mapping[str, int]
) -> Iterator[Segment]:
    """Yield (start, end, pattern, cost) for each substring of ``value`` that matches a pattern."""
    yield from _words(value, word_ranks)
    yield from _find_keyboard_walks(value)
    yield from _find_repeats(value, word_ranks)
    for regex, cost in _DATE_PATTERNS:
        for match in regex.finditer(value):
            yield *match.span(1), "date", cost


def _words(value: str, word_ranks: Mapping[str, int]) -> Iterator[Segment]:
    """Yield dictionary matches. Guesses equal the rank, doubled per uppercase or leet character."""
    normalised = value.translate(_LEET_TRANSLATION)
    for run in re.finditer(rf"[^\W\d_]{{{SHORTEST_WORD},}}", normalised):
        for start in range(*run.span()):
            for end in range(
                start + SHORTEST_WORD, min(start + LONGEST_WORD, run.end()) + 1
            ):
                if rank := word_ranks.get(normalised[start:end]):
                    n_substitutions = sum(
                        a != b for a, b in zip(value[start:end], normalised[start:end])
                    )
                    yield start, end, "word", math.log10(rank * 2**n_substitutions)


def _find_keyboard_walks(value: str) -> Iterator[Segment]:
    """Yield keyboard walks, scored by the choice of start key, length and direction at each turn."""
    start, turns, direction = 0, 0, None
    for pos in range(1, len(value)):
        previous = _KEY_POSITIONS.get(value[pos - 1])
        current = _KEY_POSITIONS.get(value[pos])
        step = (
            previous
            and current
            and (current[0] - previous[0], current[1] - previous[1])
        )
        if step not in _ADJACENT_KEY_OFFSETS:
            start, turns, direction = pos, 0, None
            continue
        if step != direction:
            turns = turns + 1
            direction = step
            last_turn = pos - 1
        for walk_start, n_directions in {(start, turns), (last_turn, 1)}:
            if (length := pos + 1 - walk_start) >= 3:
                cost = math.log10(
                    len(_KEY_POSITIONS) / 2 * length
                ) + n_directions * math.log10(len(_ADJACENT_KEY_OFFSETS))
                yield walk_start, pos + 1, "keyboard", cost


def _find_repeats(value: str, word_ranks: Mapping[str, int]) -> Iterator[Segment]:
    """Yield repeated substrings, scored by the cost of the repeating unit and the repeat count."""
    for match in re.finditer(rf"(.{{1,{_MAX_REPEAT_UNIT_LENGTH}}}?)\1++", value):
        unit = match[1]
        cost = estimate_guess_cost(unit, word_ranks)[0] - SEGMENT_COST
        yield *match.span(), "repeat", cost + math.log10(len(match[0]) // len(unit))
