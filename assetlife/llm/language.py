"""Language identification by cross-parsing (Ziv and Merhav, 1993).

Each language has a reference text and its suffix automaton. A document is greedily parsed, left to
right, into the longest phrases found in the reference text. The phrase count times the bits per
phrase estimates its cross-entropy under that language, and the lowest estimate is the prediction.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, length, lit, pmod, substring, xxhash64

from assetlife.llm.batches import select, text_bytes, text_chunks
from assetlife.llm.ranking import first_per_group
from assetlife.llm.tables import select_id_and_text, sanitised_text
from assetlife.operators.frames import require_columns
from assetlife.workspace import materialize

UNDETERMINED = "und"

# All automata are broadcast to every executor, so larger models are rejected.
MAX_MODEL_BYTES = 512 << 20

_LETTER = r"\p{L}"
_SPACE = ord(" ")

# This byte never occurs in UTF-8. It terminates each document and resets the parser to the root.
_END_MARKER = 0xFF

# ASCII digits, punctuation and whitespace carry little language signal, so they map to a space.
_NORMALISATION_TABLE = np.array(
    [b if b > 127 or chr(b).isalpha() else _SPACE for b in range(256)], np.uint8
)

# Text is split into lanes of this length so that parsing can be vectorised across them.
_LANE_BYTES = 256


@dataclass(frozen=True)
class LanguageModel:
    """A model holding each language's name, reference text size in bytes and automaton edges."""

    automata: tuple[tuple[str, int, bytes], ...]

    def predict(self, documents: DataFrame) -> DataFrame:
        """Predict the language of each document independently, using its full text.

        Every input row yields one output row, including duplicates and rows with a null id. A text
        that is null or has no letters is labelled ``und`` with score 0, as is every text if the
        model has no languages. Ties are broken alphabetically. Other columns are ignored.

        Returns:
            ``doc_id``, ``lang_pred``, ``score`` (the fraction of bits saved relative to the
            runner-up, or 1 if there is none) and the predicted language's ``bits_per_byte``.
        """
        broadcast_automata = documents.sparkSession.sparkContext.broadcast(
            self.automata
        )

        def predict_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in text_chunks(batches):
                yield _identify_batch(chunk, broadcast_automata.value)

        schema = "doc_id long, lang_pred string, score double, bits_per_byte double"
        return select_id_and_text(documents).mapInArrow(predict_batches, schema)


def fit_languages(
    labelled: DataFrame,
    sample_documents: int = 256,
    specimen_bytes: int = 65_536,
    seed: int = 0,
) -> LanguageModel:
    """Build an automaton for every non-null ``lang`` with at least one text containing a letter.

    Args:
        sample_documents: Maximum number of documents sampled per language. Duplicates count once.
        specimen_bytes: Maximum size of each reference text in bytes, split evenly across the
            sampled documents. Each contributes a substring starting at a random offset.
    """
    require_columns(labelled, ["doc_id", "text", "lang"])
    sample_hash = xxhash64(lit(seed), "doc_id", "text")
    start = 1 + pmod(sample_hash, greatest(length("text") - specimen_bytes + 1, lit(1)))
    eligible = labelled.where(
        col("lang").isNotNull() & col("text").rlike(_LETTER)
    ).select(
        col("lang").cast("string"),
        sample_hash.alias("draw"),
        substring(sanitised_text(), start.cast("int"), specimen_bytes).alias("text"),
    )

    def fit_language(sample: pa.Table) -> pa.Table:
        reference_text = _build_reference_text(
            sample["text"].combine_chunks().unique(), specimen_bytes
        )
        edges = build_suffix_automaton(reference_text).tobytes()
        return pa.table(
            {
                "lang": sample["lang"][:1],
                "size": [len(reference_text)],
                "edges": [edges],
            }
        )

    samples_by_lang = first_per_group(
        eligible, "lang", sample_documents, "draw"
    ).groupBy("lang")
    automata = materialize(
        samples_by_lang.applyInArrow(
            fit_language, "lang string, size long, edges binary"
        )
    )
    if (automata.agg(F.sum(length("edges"))).first()[0] or 0) > MAX_MODEL_BYTES:
        raise ValueError("there are too many languages for so many specimen_bytes each")
    return LanguageModel(tuple(sorted(map(tuple, automata.collect()))))


def build_suffix_automaton(reference_text: bytes) -> np.ndarray:
    """Build the minimal suffix automaton, rooted at state 0, as (state, byte, next state) rows."""
    edges = [{}]
    suffix_links = [-1]
    max_lengths = [0]
    last = 0
    for byte in reference_text:
        state, last = last, len(edges)
        edges.append({})
        suffix_links.append(0)
        max_lengths.append(max_lengths[state] + 1)
        while state >= 0 and byte not in edges[state]:
            edges[state][byte] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[last] = edges[state][byte]
        if max_lengths[target] > max_lengths[state] + 1:
            clone = len(edges)
            edges.append(dict(edges[target]))
            suffix_links.append(suffix_links[target])
            max_lengths.append(max_lengths[state] + 1)
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and edges[state][byte] == target:
                edges[state][byte] = clone
                state = suffix_links[state]
    rows = [
        (state, *edge)
        for state, outgoing in enumerate(edges)
        for edge in outgoing.items()
    ]
    return np.array(rows, np.int32).reshape(-1, 3)


def count_phrases(
    data: np.ndarray, offsets: np.ndarray, automata: Sequence[np.ndarray]
) -> np.ndarray:
    """Count the longest-match phrases for each automaton and each text in ``data``.

    A byte that is missing from the reference text counts as its own phrase.
    """
    stream = np.insert(data, offsets[1:], _END_MARKER)
    stream = np.append(
        stream, np.full(-len(stream) % _LANE_BYTES, _END_MARKER, np.uint8)
    )
    lanes = np.ascontiguousarray(stream.reshape(-1, _LANE_BYTES).T)
    text_starts = offsets[:-1] + np.arange(len(offsets) - 1)
    phrase_starts = (_find_phrase_starts(lanes, edges).T.ravel() for edges in automata)
    return np.array(
        [np.add.reduceat(flags, text_starts, dtype=np.int32) for flags in phrase_starts]
    )


def _build_transition_table(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Return an automaton's byte-to-column lookup, complete transition table and table width.

    A missing edge starts a new phrase at the current byte. These transitions point to the first
    ``width`` rows, which are reserved for phrase starts; the next row is the root. Each entry is
    the offset of its target row in the flattened table.
    """
    state, byte, target = edges.T
    alphabet = byte[state == 0]
    width = len(alphabet) + 2
    byte_to_column = np.full(256, width - 2, np.uint8)
    byte_to_column[alphabet], byte_to_column[_END_MARKER] = (
        np.arange(width - 2),
        width - 1,
    )

    table = np.empty((width + target.max(initial=0) + 1, width), np.int32)
    table[:] = restart_transitions = np.append(np.arange(width - 1), width) * width
    table[state + width, byte_to_column[byte]] = (target + width) * width
    table[width] = restart_transitions
    table[: width - 2] = table[target[state == 0] + width]
    return byte_to_column, table.ravel(), width


def _find_phrase_starts(lanes: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Return a mask of phrase starts in ``lanes``, whose columns are consecutive text segments.

    Every lane is first parsed from the root. If the previous lane ended in another state, the lane
    is reparsed from that state until it converges with its earlier path, so the result matches a
    single sequential pass.
    """
    byte_to_column, table, width = _build_transition_table(edges)
    root = width * width
    path = np.empty(lanes.shape, np.int32)
    start_states = states = np.full(lanes.shape[1], root, np.int32)
    for step, row in enumerate(lanes):
        path[step] = states = table.take(states + byte_to_column.take(row))

    while len(stale_lanes := np.flatnonzero(start_states[1:] != path[-1, :-1]) + 1):
        start_states[stale_lanes] = states = path[-1, stale_lanes - 1]
        for step, row in enumerate(lanes):
            states = table.take(states + byte_to_column.take(row[stale_lanes]))
            diverged = states != path[step, stale_lanes]
            stale_lanes = stale_lanes[diverged]
            states = states[diverged]
            if not len(stale_lanes):
                break
            path[step, stale_lanes] = states
    return path < root


def _normalise_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase the texts and normalise separators to a single space after each word."""
    space = pa.scalar(" ", texts.type)
    empty = pa.scalar("", texts.type)
    data, offsets = text_bytes(
        pc.binary_join_element_wise(pc.utf8_lower(texts), empty, space)
    )
    data = _NORMALISATION_TABLE[data]
    keep_mask = data != _SPACE
    keep_mask[1:] |= keep_mask[:-1]
    return select(data, offsets, keep_mask)


def _build_reference_text(texts: pa.Array, max_bytes: int) -> bytes:
    """Sample up to ``max_bytes`` evenly from the texts, reallocating short texts' unused quota."""
    normalised = [
        _normalise_texts(texts[row : row + 1])[0].tobytes() for row in range(len(texts))
    ]
    reference_text = b""
    for index, text in enumerate(
        sorted(normalised, key=lambda text: (len(text), text))
    ):
        quota = min(
            math.ceil((max_bytes - len(reference_text)) / (len(normalised) - index)),
            len(text),
        )
        start = zlib.crc32(text) % (len(text) - quota + 1)
        reference_text += text[start : start + quota]
    return reference_text


def _identify_batch(chunk: pa.RecordBatch, automata: Sequence[tuple]) -> pa.RecordBatch:
    predictions = np.full(len(chunk), UNDETERMINED, object)
    scores = np.zeros(len(chunk))
    entropies = np.full(len(chunk), np.nan)
    has_letter = pc.match_substring_regex(chunk["text"], _LETTER).to_numpy(
        zero_copy_only=False
    )
    if automata and has_letter.any():
        languages, sizes, edges = zip(*automata)
        data, offsets = _normalise_texts(chunk["text"].filter(has_letter))
        edges = [np.frombuffer(buffer, np.int32).reshape(-1, 3) for buffer in edges]
        # A phrase is encoded as its position in the reference text or as one of 256 literal bytes.
        phrase_bits = np.log2(np.array(sizes) + 256)[:, None]
        bits_per_byte = (
            count_phrases(data, offsets, edges) * phrase_bits / np.diff(offsets)
        )
        min_entropy, *other_entropies = np.sort(bits_per_byte, axis=0)
        predictions[has_letter] = np.array(languages, object)[
            bits_per_byte.argmin(axis=0)
        ]
        scores[has_letter] = (
            1 - min_entropy / other_entropies[0] if other_entropies else 1
        )
        entropies[has_letter] = min_entropy
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"],
            "lang_pred": pa.array(predictions, pa.string()),
            "score": scores,
            "bits_per_byte": pa.array(entropies, from_pandas=True),
        }
    )
