from __future__ import annotations

import random

import numpy as np
import pytest

from assetlife.llm.batches import sizes_to_offsets
from assetlife.llm.language import count_phrases, fit_languages, build_suffix_automaton
from tests.helpers import assert_same_rows, collect_rows, table
from tests.llm.corpora import DOCUMENT_SCHEMA, add_conflicting_columns

LABELLED_SCHEMA = "doc_id long, text string, lang string"


def count_phrases_brute_force(text: bytes, reference: bytes) -> int:
    num_phrases = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in reference:
            end += 1
        num_phrases, start = num_phrases + 1, end
    return num_phrases


@pytest.mark.parametrize("seed", range(5))
def test_phrase_counts_match_brute_force(seed):
    rng = random.Random(seed)
    references = [bytes(rng.choices(b"abc", k=size)) for size in (1, 9, 900)] + [
        b"a" * 7
    ]
    texts = [bytes(rng.choices(b"aabbcd", k=rng.randrange(700))) for _ in range(12)]
    texts += [b"", b"a" * 3000, references[2] * 2]
    data = np.frombuffer(b"".join(texts), np.uint8)
    offsets = sizes_to_offsets(list(map(len, texts)))
    counts = count_phrases(
        data, offsets, [build_suffix_automaton(text) for text in references]
    )
    assert counts.tolist() == [
        [count_phrases_brute_force(text, ref) for text in texts] for ref in references
    ]


def test_predict_handles_edge_case_rows_ties_and_long_texts(spark):
    train_rows = [(1, "the cat", "en"), (1, "the cat", "en"), (2, "КОТ спит", "ru")]
    train_rows += [
        (3, "the cat", "sco"),
        (4, None, "fr"),
        (5, "123", "de"),
        (None, "zzz", None),
    ]
    model = fit_languages(
        add_conflicting_columns(
            table(spark, train_rows, LABELLED_SCHEMA), "draw", "size"
        )
    )
    assert [language for language, _, _ in model.automata] == ["en", "ru", "sco"]

    texts = [
        None,
        "",
        "12 + 3",
        "кот!",
        "cat",
        "the cat " * 1000 + "кот спит " * 50_000,
    ]
    docs_df = table(
        spark, [*enumerate(texts), (3, "кот!"), (None, "спит")], DOCUMENT_SCHEMA
    )
    predictions_df = model.predict(add_conflicting_columns(docs_df, "score", "lang"))
    expected = [(0, "und", 0), (1, "und", 0), (2, "und", 0), (3, "ru", 1), (3, "ru", 1)]
    expected += [(4, "en", 0), (5, "ru", 1), (None, "ru", 1)]
    assert_same_rows(
        predictions_df.selectExpr("doc_id", "lang_pred", "ceil(score)"), expected
    )
    assert model.predict(docs_df.limit(0)).collect() == []


def test_shared_header_does_not_dominate_reference_texts(spark):
    train_rows = [
        (doc_id, f"{'header ' * 50}{word * (100 + doc_id)}", language)
        for doc_id in range(20)
        for word, language in (("cat ", "en"), ("gato ", "es"))
    ]
    model = fit_languages(table(spark, train_rows, LABELLED_SCHEMA), specimen_bytes=300)
    predictions_df = model.predict(
        table(spark, [(1, "cat cat"), (2, "gato gato")], DOCUMENT_SCHEMA)
    )
    assert_same_rows(
        predictions_df.select("doc_id", "lang_pred"), [(1, "en"), (2, "es")]
    )


def test_predicts_undetermined_without_training_data(spark):
    model = fit_languages(table(spark, [], LABELLED_SCHEMA))
    assert collect_rows(model.predict(table(spark, [(1, "cat")], DOCUMENT_SCHEMA))) == [
        (1, "und", 0, None)
    ]


def test_reference_text_respects_byte_limit(spark):
    train_df = table(
        spark, [(n, f"text {'abc' * n}", "en") for n in range(300)], LABELLED_SCHEMA
    )
    assert (
        fit_languages(train_df, sample_documents=20, specimen_bytes=500).automata[0][1]
        == 500
    )
