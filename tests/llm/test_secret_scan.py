"""All passwords, keys and tokens in these tests are fake."""

from __future__ import annotations

import functools
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from assetlife.llm.guessing import (
    CHARACTER_COST,
    SEGMENT_COST,
    estimate_guess_cost,
    find_pattern_segments,
)
from assetlife.llm.secret_scan import FIXED_KINDS, redact_secrets, scan_secrets
from tests.helpers import assert_same_rows, table
from tests.llm.corpora import documents, add_conflicting_columns

WORD_RANKS = {"password": 1, "dragon": 10, "horse": 1000}

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_PATTERNS = [
    (ASSIGNMENT_PATTERN, 2, 6),
    (r"AKIA[A-Z0-9]+", 0, 20),
    (r"[0-9a-f]+", 0, 24),
]


@pytest.mark.parametrize(
    "value, patterns",
    [
        ("", []),
        ("P@ssw0rd", ["word"]),
        ("dragon1987", ["word", "date"]),
        ("24.12.2019", ["date"]),
        ("qwertyuiop", ["keyboard"]),
        ("zaq12wsxcde3", ["keyboard"]),
        ("horsehorsehorse", ["repeat"]),
        ("x7#Lq9", ["brute_force"]),
        ("horse%8kasdfghjkkkkkkkk", ["word", "brute_force", "keyboard", "repeat"]),
    ],
)
def test_min_cost_segmentation_returns_expected_patterns(value, patterns):
    assert estimate_guess_cost(value, WORD_RANKS)[1] == patterns


def test_guess_cost_matches_hand_computed_values():
    assert estimate_guess_cost("dragon", WORD_RANKS)[0] == pytest.approx(0.5 + 1)
    assert estimate_guess_cost("horse#~", WORD_RANKS)[0] == pytest.approx(
        0.5 + 3 + 0.5 + 2
    )
    assert estimate_guess_cost("k" * 100_000, WORD_RANKS)[0] == pytest.approx(
        0.5 + 1 + 5
    )


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([*"asdf1290-", "drag0n", "horse", "2011", "qwe"]), max_size=9
    )
)
def test_guess_cost_is_minimum_over_all_segmentations(parts):
    value = "".join(parts)
    segments = [
        (start, end, cost)
        for start, end, _, cost in find_pattern_segments(value, WORD_RANKS)
    ]
    segments += [
        (a, b, (b - a) * CHARACTER_COST)
        for b in range(len(value) + 1)
        for a in range(b)
    ]

    @functools.cache
    def min_cost_from(pos: int) -> float:
        costs = [
            SEGMENT_COST + cost + min_cost_from(b)
            for a, b, cost in segments
            if a == pos
        ]
        return min(costs, default=0)

    assert estimate_guess_cost(value, WORD_RANKS)[0] == pytest.approx(min_cost_from(0))


def test_fixed_pattern_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    parts = [
        *" =:'\"é😀\n",
        "Token",
        "API_key",
        "ſecret",
        "passwd=",
        "AKIA",
        "0123456789",
        "abcdef",
    ]
    texts = ["".join(rng.choices(parts, [1] * 13 + [6, 3], k=40)) for _ in range(400)]
    texts.append("clean " * 200_000 + "secret: abcdef")
    for row in scan_secrets(documents(spark, texts)).collect():
        expected = [
            (kind, *match.span(group))
            for kind, (pattern, group, min_length) in zip(FIXED_KINDS, SECRET_PATTERNS)
            for match in re.finditer(pattern, texts[row.doc_id])
            if len(match[group]) >= min_length
        ]
        actual = [span[:3] for span in row.spans if span.kind in FIXED_KINDS]
        assert actual == sorted(expected, key=lambda span: span[1])


def test_spans_with_same_offsets_are_ordered_by_kind(spark):
    texts = [f"token={'a' * 24}", f"api_key: 'AKIA{'A' * 16}'"]
    rows = sorted(scan_secrets(documents(spark, texts)).collect())
    assert [[span[:3] for span in row.spans] for row in rows] == [
        [("assign", 6, 30), ("hex", 6, 30)],
        [("assign", 10, 30), ("access", 10, 30)],
    ]


def test_flags_only_hard_to_guess_values_as_credentials(spark):
    secrets_by_text = {
        "pwd=x7#Lq9!vRm, then": ["x7#Lq9!vRm"],
        "db://app:Zk4%uu71&p@host/x": ["Zk4%uu71&p"],
        "Authorization: Bearer eyJhbGciOi.x91": ["eyJhbGciOi.x91"],
        'passphrase = "j8 Qm 3v Zt"': ["j8 Qm 3v Zt"],
        "pwd=qwertyuiop2019": [],
        "pwd: ************": [],
        "The password is mandatory. Everything is mandatory": [],
    }
    rows = sorted(scan_secrets(documents(spark, secrets_by_text)).collect())
    for row, (text, expected) in zip(rows, secrets_by_text.items(), strict=True):
        assert [text[span.start : span.end] for span in row.spans] == expected


def test_redaction_merges_overlapping_spans_and_preserves_other_data(spark):
    secret = f"é token={'0123456789abcdef' * 2} and pwd=x7#Lq9!vRm"
    rows = [
        (1, secret, 0),
        (1, secret, 0),
        (2, None, None),
        (None, "", 0),
        (3, "clean", 99),
    ]
    df = table(spark, rows, "doc_id long, text string, n_chars long")
    df = add_conflicting_columns(df, "spans", "redacted")
    masked = (1, "é token=[REDACTED] and pwd=[REDACTED]", 37)
    expected = [
        (*row, "own spans", "own redacted") for row in (masked, masked, *rows[2:])
    ]
    assert_same_rows(redact_secrets(df), expected)
    assert sorted(len(row.spans) > 0 for row in scan_secrets(df).collect()) == [
        0,
        0,
        0,
        1,
        1,
    ]
    assert scan_secrets(df.limit(0)).collect() == []
