"""Batch encoding of texts to token IDs with few tokenizer calls.

A byte-level tokenizer never looks past a word boundary, so each distinct word is encoded once.
Words of plain letters also skip pre-tokenization and are passed to the model in batches.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from assetlife.llm.batches import binary_array, list_array, text_bytes

# Size limit of the per-task word cache. It holds the first words seen, including the frequent ones.
_CACHED_BYTES = 1_500_000

_WORDS_PER_CALL = 16
_IDS = pa.list_(pa.uint32())

# Byte-level vocabularies map visible bytes to Latin-1 and the rest to code points from U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if chr(byte) == " " or not chr(byte).isprintable()
]
_BYTE_TO_UNICODE = np.array(
    [
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
        for byte in range(256)
    ],
    "<u2",
)

# Separates words within a tokenizer call. This byte never occurs in UTF-8.
_SEPARATOR = 0xFF

# An optional space followed by Latin or Cyrillic letters, which the pre-tokenizer never splits.
_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ſЀ-џ]+$"


@dataclass(frozen=True)
class TokenizerDefinition:
    """A tokenizer's JSON definition and the optimizations that preserve its output.

    Attributes:
        by_word: Whether a text can be encoded word by word.
        joins_words: Whether words can be joined with a separator that the model never merges.
    """

    source: str
    by_word: bool
    joins_words: bool

    @classmethod
    def parse(cls, source: str) -> TokenizerDefinition:
        config = json.loads(source)
        by_word = _encodes_words_independently(config)
        return cls(source, by_word, by_word and _stops_at_separator(config["model"]))


class TextEncoder:
    """A per-task tokenizer that caches token IDs by word."""

    def __init__(self, definition: TokenizerDefinition) -> None:
        self._definition = definition
        self._tokenizer = Tokenizer.from_str(definition.source)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # Disable the model's cache: it outlives the model, so reused workers would leak one per task.
        if hasattr(self._tokenizer.model, "_resize_cache"):
            self._tokenizer.model._resize_cache(0)
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], _IDS)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token IDs and per-text offsets, without adding special tokens."""
        data, offsets = text_bytes(texts)
        bounds = offsets
        if self._definition.by_word:
            bounds = np.sort(
                np.append(offsets, _find_word_boundaries(data, offsets)), kind="stable"
            )
        num_cached = len(self._words)
        words = pa.concat_arrays(
            [self._words, binary_array(data, bounds)]
        ).dictionary_encode()
        ids_by_word = pa.concat_arrays(
            [self._ids, self._encode_each(words.dictionary[num_cached:])]
        )
        num_to_cache = (
            np.searchsorted(text_bytes(words.dictionary)[1], _CACHED_BYTES) - 1
        )
        self._words, self._ids = (
            words.dictionary[:num_to_cache],
            ids_by_word[:num_to_cache],
        )

        ids = ids_by_word.take(words.indices[num_cached:])
        text_offsets = ids.offsets.to_numpy()[np.searchsorted(bounds, offsets)]
        return ids.flatten().to_numpy(), text_offsets.astype(np.int64)

    def _encode_each(self, words: pa.Array) -> pa.Array:
        words = words.cast(pa.string())
        if not self._definition.joins_words:
            return self._encode_singly(words)
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD)
        non_plain_ids = self._encode_singly(words.filter(pc.invert(is_plain)))
        all_ids = pa.concat_arrays(
            [non_plain_ids, self._encode_joined(words.filter(is_plain))]
        )
        return all_ids.take(pc.sort_indices(pc.sort_indices(is_plain)))

    def _encode_singly(self, words: pa.Array) -> pa.Array:
        encode = self._tokenizer.encode
        return pa.array(
            [encode(w, add_special_tokens=False).ids for w in words.to_pylist()], _IDS
        )

    def _encode_joined(self, words: pa.Array) -> pa.Array:
        data, offsets = text_bytes(words)
        joined_bytes = np.insert(data, offsets[1:], _SEPARATOR)
        joined_text = _BYTE_TO_UNICODE[joined_bytes].tobytes().decode("utf-16-le")
        starts = offsets[:-1] + np.arange(len(words))
        batch_spans = pairwise([*starts[::_WORDS_PER_CALL].tolist(), len(joined_text)])
        tokenize = self._tokenizer.model.tokenize
        ids = np.array(
            [
                token.id
                for start, end in batch_spans
                for token in tokenize(joined_text[start:end])
            ],
            np.uint32,
        )
        ends = np.flatnonzero(ids == self._tokenizer.token_to_id(chr(_SEPARATOR)))
        return list_array(
            np.delete(ids, ends), np.append(0, ends - np.arange(len(ends)))
        )


def _encodes_words_independently(config: dict) -> bool:
    """Return whether the tokenizer is byte-level and never looks past a word boundary."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and all(
            re.fullmatch(r"<[\w|/]+>", token["content"]) and not token["rstrip"]
            for token in config["added_tokens"]
        )
    )


def _stops_at_separator(model: dict) -> bool:
    """Return whether the model is plain, position-independent BPE that never merges a separator."""
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        "merges" in model
        and not any(map(model.get, unsupported_options))
        and [token for token in model["vocab"] if chr(_SEPARATOR) in token]
        == [chr(_SEPARATOR)]
    )


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return offsets of guaranteed token boundaries at spaces, commas, periods and newlines."""
    spaces = np.flatnonzero(data[3:] == ord(" ")) + 3
    # Non-ASCII whitespace in UTF-8 is two bytes starting with C2, or three starting with E1-E3.
    may_follow_whitespace = (data[spaces - 2] == 0xC2) | np.isin(
        data[spaces - 3], (0xE1, 0xE2, 0xE3)
    )
    spaces = spaces[(data[spaces - 1] > ord(" ")) & ~may_follow_whitespace]

    punctuation = np.flatnonzero((data[1:] == ord(",")) | (data[1:] == ord("."))) + 1
    lead_byte = data[punctuation - 2]
    last_byte = data[punctuation - 1]
    # Match two-byte Latin and Cyrillic letters by lead byte, excluding the symbols C3 97 and C3 B7.
    is_two_byte_letter = np.isin(lead_byte, (0xC4, 0xC5, 0xD0, 0xD1)) | (
        lead_byte == 0xC3
    ) & ~np.isin(last_byte, (0x97, 0xB7))
    punctuation = punctuation[
        is_two_byte_letter | (last_byte >= ord("a")) & (last_byte <= ord("z"))
    ]

    # A newline is its own token when followed by non-whitespace in the same text.
    line_starts = np.setdiff1d(np.flatnonzero(data == ord("\n")) + 1, offsets)
    line_starts = line_starts[
        (data[line_starts] >= ord("A"))
        & ~np.isin(data[line_starts], (0xC2, 0xE1, 0xE2, 0xE3))
    ]
    return np.concatenate([spaces, punctuation, line_starts - 1, line_starts])
