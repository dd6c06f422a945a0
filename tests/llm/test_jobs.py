"""Tests for the corpus jobs and the five-stage pipeline, run on a directory of tables."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from assetlife.llm import statements
from assetlife.llm.packing import DEFAULT_TOKENIZER
from tests.helpers import assert_same_rows, collect_rows, table
from tests.llm.corpora import documents, edited, add_conflicting_columns, words


def test_pipeline_applies_every_stage(spark, tmp_path):
    # Synthetic documents: clean, low quality ("!!" after each word), and one with a fake secret.
    rng = random.Random(0)
    clean_docs = [words(rng, 120) for _ in range(20)]
    texts = [" ".join(text) for text in clean_docs] + [
        "!! ".join(words(rng, 90)) for _ in range(10)
    ]
    texts += [texts[0], " ".join(edited(rng, clean_docs[1], 1)), None, ""]
    texts[3] += " pwd=x7#Lq9!vRm"
    rows = [(n, text, None, "web", len(text or "")) for n, text in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    corpus_df = add_conflicting_columns(
        table(spark, [*rows, rows[5]], schema), "kept", "component_id", "ids"
    )
    inputs = {
        "documents": corpus_df,
        "labels": spark.range(8, 27).selectExpr(
            "id AS doc_id", "int(id < 20) AS quality"
        ),
        "benchmark": table(
            spark, [(0, " ".join(clean_docs[2][50:70]))], "item_id long, text string"
        ),
    }
    for name, df in inputs.items():
        df.coalesce(1).write.parquet(str(tmp_path / f"{name}.parquet"))

    chunks_df = corpus_pipeline.run(
        spark, str(tmp_path), output=str(tmp_path / "stages")
    )
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/stages/{name}")
        for name, _ in corpus_pipeline.STAGES
    ]
    retained_ids = [0, 1, *range(3, 20)]
    for stage_df, expected_ids in zip(
        stage_dfs, [[*range(20), 5, 30, 31], range(20), retained_ids, retained_ids]
    ):
        assert stage_df.columns == corpus_df.columns
        assert_same_rows(stage_df.select("doc_id"), zip(expected_ids))

    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    decoded_texts = {
        doc_id: tokenizer.decode(np.frombuffer(ids, "<u4")[:-1].tolist())
        for doc_id, ids in collect_rows(chunks_df, "doc_id", "ids")
    }
    assert decoded_texts == {
        n: texts[n].replace("x7#Lq9!vRm", "[REDACTED]") for n in retained_ids
    }
