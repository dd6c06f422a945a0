"""Pack tokenised documents into training sequences using first-fit decreasing bin packing.

Each document is split into full-length pieces and a remainder. The pieces are hash-partitioned into
groups of a fixed target size, and each group is packed independently: longest piece first, into the
first sequence it fits, found in logarithmic time with a tournament tree over the free capacities.
Spark sorts the pieces and streams them through the packer, so no task buffers a group's tokens.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    desc,
    floor,
    lit,
    octet_length,
    pmod,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from assetlife.llm.batches import (
    binary_array,
    sizes_to_offsets,
    concat_ranges,
    release_memory,
    text_chunks,
)
from assetlife.llm.tables import select_id_and_text
from assetlife.llm.token_ids import TextEncoder, TokenizerDefinition

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_TOKEN_ID_DTYPE = np.dtype("<u4")

# Used only to estimate the number of groups.
_BYTES_PER_TOKEN = 3


def pack_documents(
    documents: DataFrame,
    capacity: int = 1024,
    tokenizer_file: str | None = None,
    end_id: int = 0,
    group_pieces: int = 4096,
    seed: int = 0,
) -> DataFrame:
    """Tokenise documents, split them into pieces and assign each piece a sequence and offset.

    ``end_id`` is appended to every document, so a null or empty text yields one token. Every row is
    packed, including duplicates and rows with a null id, and very long documents span many groups.
    Pieces of equal length are ordered by ``doc_id``. Other columns are ignored, and empty input
    returns no rows.

    Args:
        tokenizer_file: Driver-local path to a ``tokenizers`` library file. Defaults to
            ``DEFAULT_TOKENIZER`` in the directory set by the ``TOKENIZER_DIR`` environment variable.
        group_pieces: Approximate number of pieces per packing group.

    Returns:
        One row per piece: ``doc_id``, ``start`` within the document's ``doc_tokens`` tokens,
        ``length``, ``ids`` as little-endian uint32, ``sequence_id`` and ``offset`` in that sequence.
    """
    if capacity < 1 or group_pieces < 1:
        raise ValueError("a sequence needs room for a token, and a group for a piece")
    path = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER
    )
    definition = TokenizerDefinition.parse(Path(path).read_text(encoding="utf-8"))
    broadcast_definition = documents.sparkSession.sparkContext.broadcast(definition)

    def tokenise_and_split(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(broadcast_definition.value)
        for chunk in text_chunks(batches):
            token_ids, offsets = encoder.encode(chunk["text"])
            token_ids = np.insert(token_ids, offsets[1:], end_id).astype(
                _TOKEN_ID_DTYPE, copy=False
            )
            yield _split_into_pieces(
                chunk["doc_id"], token_ids, np.diff(offsets) + 1, capacity
            )
            release_memory()

    texts = select_id_and_text(documents)
    estimated_pieces = F.sum(
        1 + floor(octet_length("text") / (_BYTES_PER_TOKEN * capacity))
    )
    n_groups = math.ceil((texts.agg(estimated_pieces).first()[0] or 1) / group_pieces)

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        current_group, packer = None, None
        for batch in batches:
            placements = np.empty((2, len(batch)), np.int64)
            pieces = zip(batch["group"].to_pylist(), batch["length"].to_pylist())
            for row, (group, length) in enumerate(pieces):
                if group != current_group:
                    current_group = group
                    packer = FirstFitPacker(capacity)
                bin_index, offset = packer.place(length)
                placements[:, row] = bin_index * n_groups + group, offset
            packed_batch = batch.drop_columns("group").append_column(
                "sequence_id", placements[0]
            )
            yield packed_batch.append_column("offset", placements[1])

    group = pmod(xxhash64(lit(seed), "doc_id", "start", "ids"), lit(n_groups))
    partitioned = (
        texts.mapInArrow(tokenise_and_split, _PIECES_SCHEMA)
        .withColumn("group", group)
        .repartition("group")
    )
    sorted_pieces = partitioned.sortWithinPartitions(
        "group", desc("length"), "doc_id", "start", "ids"
    )
    return sorted_pieces.mapInArrow(
        pack_partition, f"{_PIECES_SCHEMA}, sequence_id long, offset long"
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into sequences, padded to ``capacity`` unless the length is a power of two.

    Returns:
        ``sequence_id``, ``n_tokens`` before padding, ``ids`` encoded as in the pieces, and the
        pieces' ``doc_ids`` and ``offsets``, which can be used to build an attention mask.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        capacity
    )
    padding = lit(np.array(pad_id, _TOKEN_ID_DTYPE).tobytes())
    return sequences.select(
        "sequence_id",
        "n_tokens",
        rpad(
            token_ids, (padded_length * _TOKEN_ID_DTYPE.itemsize).cast("int"), padding
        ).alias("ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


class FirstFitPacker:
    """First-fit bin packer for bins of equal capacity, backed by a tournament tree.

    Each leaf holds a bin's free capacity, and each internal node holds the maximum of its children.
    """

    def __init__(self, capacity: int) -> None:
        self._capacity = capacity
        self._room = [0, capacity]

    def place(self, length: int) -> tuple[int, int]:
        """Place an item and return its bin index and offset. The item must fit in an empty bin."""
        if self._room[1] < length:
            self._double()
        tree = self._room
        n_leaves = len(self._room) // 2
        node = 1
        while node < n_leaves:
            node = 2 * node + (tree[2 * node] < length)
        placement = node - n_leaves, self._capacity - tree[node]
        tree[node] -= length
        while node := node // 2:
            tree[node] = max(tree[2 * node], tree[2 * node + 1])
        return placement

    def _double(self) -> None:
        n_leaves = len(self._room) // 2
        self._room = tree = (
            [0] * 2 * n_leaves + self._room[n_leaves:] + [self._capacity] * n_leaves
        )
        for node in reversed(range(1, 2 * n_leaves)):
            tree[node] = max(tree[2 * node], tree[2 * node + 1])


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // capacity)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    starts = concat_ranges(0, piece_counts) * capacity
    lengths = np.minimum(doc_lengths[doc_indices] - starts, capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_lengths[doc_indices],
            "ids": binary_array(token_ids, sizes_to_offsets(lengths)),
        }
    )
