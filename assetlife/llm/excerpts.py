"""Align each chain's document and source excerpts into passages with code point offsets."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from assetlife.llm.batches import sizes_to_offsets, concat_ranges, release_memory
from assetlife.llm.chaining import align_chains, identity
from assetlife.llm.seeds import PassageSearchConfig
from assetlife.llm.words import TokenizedTexts

# Chains are buffered until their alignment windows total this many words, then aligned together.
_WORDS_PER_BATCH = 3 << 19


def aligned_passages(
    batches: Iterable[pa.RecordBatch], search: PassageSearchConfig
) -> Iterator[pa.RecordBatch]:
    """Yield the aligned passages of each chain, given both excerpts and their start offsets."""
    release_memory()
    buffer = []
    for batch in filter(len, batches):
        buffer.append(_Excerpts(batch, search.reach))
        if sum(len(part.words) for part in buffer) >= _WORDS_PER_BATCH:
            yield from _align_excerpts(buffer, search)
            buffer = []
    if buffer:
        yield from _align_excerpts(buffer, search)


class _Excerpts:
    """Tokenized alignment windows for a batch of chains: document side first, then source side."""

    def __init__(self, batch: pa.RecordBatch, reach: int) -> None:
        def concat_sides(name: str) -> pa.Array:
            return pa.concat_arrays([batch[f"{name}_0"], batch[f"{name}_1"]])

        texts = TokenizedTexts.of(concat_sides("text"))
        self.lengths = batch["fragments"].value_lengths().to_numpy()
        fragments = batch["fragments"].flatten().flatten().to_numpy().reshape(-1, 3).T
        chain_offsets = sizes_to_offsets(self.lengths)
        heads = fragments[:, chain_offsets[:-1]]
        tails = fragments[:, chain_offsets[1:] - 1]
        word_bases = texts.offsets[:-1] - concat_sides("first_word").to_numpy()
        low = np.maximum(word_bases + heads[:2].ravel() - reach, texts.offsets[:-1])
        high = np.minimum(
            word_bases + (tails[:2] + tails[2]).ravel() + reach, texts.offsets[1:]
        )
        word_indices = concat_ranges(low, high - low)
        offsets = sizes_to_offsets(high - low)

        self.words = texts.numbers(word_indices)
        starts = offsets[:-1].reshape(2, -1)
        ends = offsets[1:].reshape(2, -1)
        self.bounds = np.stack((starts[0], ends[0], starts[1], ends[1]))
        shifts = (starts + (word_bases - low).reshape(2, -1)).repeat(
            self.lengths, axis=1
        )
        self.fragments = np.vstack((fragments[:2] + shifts, fragments[2]))

        self.ids = np.stack([batch[name].to_numpy() for name in ("doc_id", "source")])
        self.spans = (
            texts.edges.astype(np.uint32).reshape(-1, 2).take(word_indices, axis=0)
        )
        self.continuations = np.flatnonzero((texts.data & 0xC0) == 0x80).astype(
            np.uint32
        )
        origins = concat_sides("first_character").to_numpy() - self._code_points(
            texts.origins
        )
        self.origins = origins.reshape(2, -1)

    def passages(self, alignments: np.ndarray) -> pa.RecordBatch:
        chain, start, end, source_start, source_end, edits = alignments
        doc_origin, source_origin = self.origins[:, chain]
        return pa.record_batch(
            {
                "doc_id": self.ids[0, chain],
                "source_doc_id": self.ids[1, chain],
                "start": doc_origin + self._code_points(self.spans[start, 0]),
                "end": doc_origin + self._code_points(self.spans[end - 1, 1]),
                "source_start": source_origin
                + self._code_points(self.spans[source_start, 0]),
                "source_end": source_origin
                + self._code_points(self.spans[source_end - 1, 1]),
                "n_words": end - start,
                "edits": edits,
                "identity": identity(end - start, source_end - source_start, edits),
            }
        )

    def _code_points(self, byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - self.continuations.searchsorted(byte_offsets)


def _align_excerpts(
    parts: list[_Excerpts], search: PassageSearchConfig
) -> Iterator[pa.RecordBatch]:
    bases = sizes_to_offsets([len(part.words) for part in parts])
    alignments = align_chains(
        np.concatenate([part.words for part in parts]),
        np.hstack([part.bounds + base for part, base in zip(parts, bases)]),
        np.hstack(
            [part.fragments + [[base], [base], [0]] for part, base in zip(parts, bases)]
        ),
        np.concatenate([part.lengths for part in parts]),
        search.min_words,
        search.min_identity,
        search.reach,
    )
    chain_offsets = sizes_to_offsets([len(part.lengths) for part in parts])
    for part, base, start, end in zip(parts, bases, chain_offsets, chain_offsets[1:]):
        part_alignments = alignments[
            :, (alignments[0] >= start) & (alignments[0] < end)
        ]
        yield part.passages(part_alignments - [[start], *[[base]] * 4, [0]])
