"""Detect and redact secrets.

Three fixed patterns are always reported. Other values in a credential context are reported only if
they are hard to guess, which distinguishes ``pwd=x7#Lq9!vR`` from "the password is required". The
attack dictionary uses the corpus's most frequent words, so it adapts to the corpus's languages.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, desc, floor, length, log2
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from assetlife.llm.batches import CHUNK_BYTES, text_chunks
from assetlife.llm.guessing import LONGEST_WORD, SHORTEST_WORD, estimate_guess_cost
from assetlife.llm.tables import select_id_and_text, sanitised_text
from assetlife.workspace import materialize

FIXED_KINDS = ("assign", "access", "hex")
KINDS = (*FIXED_KINDS, "credential")

# Words that an attacker tries before any other, most likely first.
COMMON_PASSWORDS = (
    "password admin welcome letmein secret login changeme default test guest root user master "
    "dragon monkey iloveyou sunshine princess football example placeholder redacted"
).split()

_REGEX_FLAGS = re.ASCII | re.IGNORECASE
_ASSIGNMENT_KEYWORDS = r"password|passwd|secret|token|api_?key"
_CREDENTIAL_KEYWORDS = rf"{_ASSIGNMENT_KEYWORDS}|pwd|passphrase|passcode|credentials?|(?:access|private|secret|api)[_-]?key"

_ASSIGNMENT_PATTERN = re.compile(
    rf"""(?:{_ASSIGNMENT_KEYWORDS})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    _REGEX_FLAGS,
)
_MIN_ASSIGNED_LENGTH = 6
_TOKEN_PATTERNS = {
    "access": re.compile(r"AKIA[A-Z0-9]{16,}"),
    "hex": re.compile(r"[0-9a-f]{24,}"),
}

# Credential contexts: after a keyword, in an authorisation header, or in a URL's userinfo.
_CONTEXT_PATTERN = re.compile(
    rf"""(?:{_CREDENTIAL_KEYWORDS})(?:["']? *[:=]| is:? ) *(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"']*[^\s"'.,;]))"""
    r"""|(?:\bbearer|authorization: *basic) +([^\s"']*[^\s"'.,;])"""
    r"""|://[^\s:/@]+:([^\s/@]+)@""",
    _REGEX_FLAGS,
)

# Every match of the patterns above contains one of these, so one pass rules out all other texts.
_PREFILTER_PATTERN = rf"(?i:{_CREDENTIAL_KEYWORDS}|bearer|authorization)|://[^ :/@]+:|AKIA|[0-9a-f]{{24}}"

_LEVELS_PER_DOUBLING = 8

_FINDINGS_SCHEMA = (
    "spans array<struct<kind string, start int, end int, log10_guesses double, patterns string, "
    "match_start int>>, redacted string"
)


def scan_secrets(
    documents: DataFrame, min_log10_guesses: float = 8.0, dictionary_size: int = 50_000
) -> DataFrame:
    """Scan each full text for secrets. Return ``doc_id`` and ``spans``, sorted by start then kind.

    Each span has a ``kind``, and a ``start`` and exclusive ``end`` in code points. Spans of one
    kind are leftmost, non-overlapping matches. ``match_start`` is the offset of the keyword for
    ``assign`` spans and equals ``start`` for other kinds.

    - ``assign``: a value of six or more characters assigned to a keyword such as ``password``.
    - ``access``: ``AKIA`` followed by 16 or more uppercase letters or digits.
    - ``hex``: 24 or more lowercase hexadecimal digits.
    - ``credential``: a value in a credential context whose guess cost is at least
      ``min_log10_guesses``.

    ``assign`` and ``credential`` spans also include the value's ``log10_guesses`` and the
    ``patterns`` of its lowest-cost segmentation, assuming an attacker who knows the
    ``dictionary_size`` most frequent words.

    The output has one row per input row, including duplicates and rows with a null ID. Null or
    empty texts have no spans. Other columns are ignored, and empty input returns no rows.
    """
    findings = _findings_column(
        documents, min_log10_guesses, dictionary_size, mask=None
    )
    return documents.select("doc_id", findings["spans"].alias("spans"))


def redact_secrets(
    documents: DataFrame,
    mask: str = "[REDACTED]",
    min_log10_guesses: float = 8.0,
    dictionary_size: int = 50_000,
) -> DataFrame:
    """Replace the spans that ``scan_secrets`` would report with ``mask``.

    All rows and columns are preserved, and ``n_chars``, if present, is updated to the new text
    length. Rows without secrets, including those with null text, are unchanged.
    """
    redacted = _findings_column(documents, min_log10_guesses, dictionary_size, mask)[
        "redacted"
    ]
    updates = {"text": redacted, "n_chars": length(redacted)}
    return documents.withColumns(
        {
            name: coalesce(expr, name)
            for name, expr in updates.items()
            if name in documents.columns
        }
    )


def rank_words(documents: DataFrame, top_n: int) -> dict[str, int]:
    """Rank the common passwords, then the corpus's ``top_n`` most frequent words, starting at 1."""

    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, 4 * CHUNK_BYTES):
            tokens = pc.ascii_split_whitespace(chunk["text"]).flatten()
            words, counts = tokens.value_counts().flatten()
            words = pc.ascii_lower(pc.ascii_trim(words, ".,;:!?()"))
            yield pa.record_batch({"word": words, "count": counts}).filter(
                pc.utf8_is_alpha(words)
            )

    counts = (
        select_id_and_text(documents)
        .select("text")
        .mapInArrow(count_words, "word string, count long")
    )
    counts = counts.where(length("word").between(SHORTEST_WORD, LONGEST_WORD))
    level = floor(_LEVELS_PER_DOUBLING * log2(F.sum("count"))).alias("level")
    totals = materialize(
        counts.groupBy("word").agg(F.sum("count").alias("count"), level)
    )

    # Prune rare words with a coarse histogram first; otherwise every task sends its own top N.
    min_level = num_candidates = 0
    for level, num_words in sorted(
        totals.groupBy("level").count().collect(), reverse=True
    ):
        if num_candidates < top_n:
            min_level = level
            num_candidates = num_candidates + num_words
    top_words = (
        totals.where(col("level") >= min_level)
        .orderBy(desc("count"), "word")
        .limit(top_n)
    )
    frequent_words = [row.word for row in top_words.collect()]
    return {
        word: rank
        for rank, word in enumerate(dict.fromkeys(COMMON_PASSWORDS + frequent_words), 1)
    }


def _findings_column(
    documents: DataFrame,
    min_log10_guesses: float,
    dictionary_size: int,
    mask: str | None,
) -> Column:
    """Build a struct column of ``spans`` and ``redacted`` text (null without a mask or any spans)."""
    broadcast_ranks = documents.sparkSession.sparkContext.broadcast(
        rank_words(documents, dictionary_size)
    )
    result_schema = StructType.fromDDL(_FINDINGS_SCHEMA)
    arrow_type = to_arrow_type(result_schema)

    def scan(texts: pa.Array) -> pa.Array:
        is_candidate = pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_numpy(
            zero_copy_only=False
        )
        findings = [([], None)]
        for row_idx in np.flatnonzero(is_candidate):
            text = texts[row_idx].as_py()
            spans = sorted(
                _find_secret_spans(text, broadcast_ranks.value, min_log10_guesses),
                key=lambda span: span[1],
            )
            redacted = (
                _mask_spans(text, spans, mask) if spans and mask is not None else None
            )
            findings.append((spans, redacted))
        return pa.array(findings, arrow_type).take(
            np.cumsum(is_candidate) * is_candidate
        )

    return arrow_udf(scan, result_schema)(sanitised_text())


def _find_secret_spans(
    text: str, word_ranks: Mapping[str, int], min_log10_guesses: float
) -> Iterator[tuple]:
    """Yield the secret spans in a text, grouped by kind in ``KINDS`` order."""
    for match in _ASSIGNMENT_PATTERN.finditer(text):
        if len(match[1]) >= _MIN_ASSIGNED_LENGTH:
            cost, patterns = estimate_guess_cost(match[1], word_ranks)
            yield "assign", *match.span(1), cost, "+".join(patterns), match.start()
    for kind, regex in _TOKEN_PATTERNS.items():
        for match in regex.finditer(text):
            yield kind, *match.span(), None, None, match.start()
    for match in _CONTEXT_PATTERN.finditer(text):
        cost, patterns = estimate_guess_cost(match[match.lastindex], word_ranks)
        if cost >= min_log10_guesses:
            start, end = match.span(match.lastindex)
            yield "credential", start, end, cost, "+".join(patterns), start


def _mask_spans(text: str, spans: list[tuple], mask: str) -> str:
    parts, cursor = [], 0
    for _, start, end, *_ in spans:
        if start > cursor or not parts:
            parts += [text[cursor:start], mask]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
