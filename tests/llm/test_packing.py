from __future__ import annotations

import os
import random
from collections import defaultdict
from pathlib import Path

import numpy as np
import psutil
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from assetlife.llm.packing import (
    DEFAULT_TOKENIZER,
    FirstFitPacker,
    assemble_sequences,
    pack_documents,
)
from assetlife.llm.token_ids import TextEncoder, TokenizerDefinition
from tests.helpers import assert_same_rows, table
from tests.llm.corpora import DOCUMENT_SCHEMA, documents, add_conflicting_columns

# Text fragments whose boundaries are error-prone in byte-level tokenization.
EDGE_CASE_FRAGMENTS = [
    *"ab Z.,\n\t'é1ßЖ×漢😀\u00a0\u0085\u2003\u3000",
    "  ",
    "'s",
    " the",
]


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def unpack_token_ids(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()


def check_round_trip(chunks, texts, capacity, tokenizer_name=DEFAULT_TOKENIZER):
    tokenizer = Tokenizer.from_file(tokenizer_file(tokenizer_name))
    ids_by_doc = defaultdict(list)
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks):
        assert (chunk.start, 4 * chunk.length) == (
            len(ids_by_doc[chunk.doc_id]),
            len(chunk.ids),
        )
        ids_by_doc[chunk.doc_id] += unpack_token_ids(chunk.ids)
    for doc_id, text in enumerate(texts):
        assert ids_by_doc[doc_id] == [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            0,
        ]
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        assert chunk.doc_tokens == len(ids_by_doc[chunk.doc_id])
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) <= capacity
    return sum(sequence_lengths.values()) / (capacity * len(sequence_lengths))


@given(st.lists(st.integers(1, 20), max_size=70))
def test_first_fit_packer_matches_linear_scan(lengths):
    bin_loads, expected = [0] * len(lengths), []
    for length in lengths:
        bin_index = next(i for i, load in enumerate(bin_loads) if load + length <= 20)
        expected.append((bin_index, bin_loads[bin_index]))
        bin_loads[bin_index] += length
    assert list(map(FirstFitPacker(20).place, lengths)) == expected


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_packed_ids_match_tokenizer_for_edge_case_texts(spark, name):
    rng = random.Random(1)
    fragments = [*EDGE_CASE_FRAGMENTS, "<|endoftext|>"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(1500)]
    texts += [None, "", " ", "long text, " * 30_000, "x" * 5000]
    chunks_df = pack_documents(
        documents(spark, texts), 64, tokenizer_file(name), group_pieces=500
    )
    assert check_round_trip(chunks_df.collect(), texts, 64, name) > 0.95


@pytest.mark.parametrize("cached_bytes", [1, 300, 1_000_000])
def test_token_ids_are_independent_of_batching_and_cache_size(
    monkeypatch, cached_bytes
):
    monkeypatch.setattr("assetlife.llm.token_ids._CACHED_BYTES", cached_bytes)
    tokenizer_json = Path(tokenizer_file(DEFAULT_TOKENIZER)).read_text(encoding="utf-8")
    encoder = TextEncoder(TokenizerDefinition.parse(tokenizer_json))
    tokenizer = Tokenizer.from_str(tokenizer_json)
    rng = random.Random(2)
    fragments = [*EDGE_CASE_FRAGMENTS, *"ÿ÷łз[\r\x00", "\n\n", "<|endoftext|>"]
    batches = [[""], ["end\n\n", "Start"], ["..."], ["plain"]]
    for _ in range(300):
        batches.append(
            ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(20)]
        )
    for texts in batches:
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_packing_is_efficient_and_independent_of_partitioning(spark, small_tables):
    corpus_df = spark.read.parquet(f"{small_tables}/documents.parquet")
    chunks = pack_documents(corpus_df).collect()
    assert (
        check_round_trip(
            chunks, [row.text for row in sorted(corpus_df.collect())], 1024
        )
        > 0.99
    )
    assert sorted(pack_documents(corpus_df.repartition(2)).collect()) == sorted(chunks)


def test_pads_sequences_unless_length_is_power_of_two(spark):
    texts = ["a" + " a" * 8, "b" + " b" * 6, "c c"]
    sequences_df = assemble_sequences(
        pack_documents(documents(spark, texts), 16), 16, pad_id=7
    )
    first, second = sorted(sequences_df.collect())
    assert (first.n_tokens, first.doc_ids, first.offsets) == (13, [0, 2], [0, 10])
    assert unpack_token_ids(first.ids)[9:] == [0, 66, 269, 0, 7, 7, 7]
    assert (second.n_tokens, len(unpack_token_ids(second.ids))) == (8, 8)


def test_handles_duplicate_rows_conflicting_columns_and_empty_input(spark):
    docs_df = table(spark, [(1, "a"), (1, "a"), (None, None)], DOCUMENT_SCHEMA)
    chunks_df = pack_documents(
        add_conflicting_columns(docs_df, "group", "ids", "length")
    )
    expected = [(1, 2, 0), (1, 2, 2), (None, 1, 4)]
    assert_same_rows(chunks_df.select("doc_id", "length", "offset"), expected)
    assert pack_documents(docs_df.limit(0)).collect() == []


def test_discarded_encoders_do_not_leak_memory():
    tokenizer_json = Path(tokenizer_file(DEFAULT_TOKENIZER)).read_text(encoding="utf-8")
    definition = TokenizerDefinition.parse(tokenizer_json)
    rng = random.Random(0)
    rss_samples = []
    text = " ".join("".join(rng.choices("bcdfgjkqvwxz", k=8)) for _ in range(100_000))
    for _ in range(9):
        TextEncoder(definition).encode(pa.array([text]))
        rss_samples.append(psutil.Process().memory_info().rss)
    assert rss_samples[-1] - rss_samples[2] < 50_000_000
