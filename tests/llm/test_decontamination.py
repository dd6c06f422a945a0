from __future__ import annotations

import random
import re

import pytest

from assetlife.llm.decontamination import drop_contaminated, find_contamination
from tests.helpers import assert_same_rows, collect_rows, table
from tests.llm.corpora import DOCUMENT_SCHEMA, documents, add_conflicting_columns, words

ITEM_SCHEMA = "item_id long, text string"


def split(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force(text: str | None, items: list[tuple]) -> tuple:
    doc_words = split(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item_words = split(item)
        size = min(10, len(item_words))
        ngrams = {
            tuple(item_words[start : start + size])
            for start in range(len(item_words) - size + 1)
        }
        for start in range(len(doc_words) - size + 1 if size else 0):
            if tuple(doc_words[start : start + size]) in ngrams:
                hit_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return len(doc_words), sorted(hit_positions), sorted(map(str, matched_ids - {None}))


def check_decontamination(spark, texts, items, **options):
    result_df = find_contamination(
        documents(spark, texts), table(spark, items, ITEM_SCHEMA), **options
    )
    rows = sorted(result_df.collect())
    for row, text in zip(rows, texts, strict=True):
        hit_positions = [position for span in row.spans for position in range(*span)]
        assert (row.n_words, hit_positions, row.item_ids) == brute_force(text, items)
        assert (row.n_hit, row.contaminated) == (
            len(hit_positions),
            bool(hit_positions),
        )
    return rows


@pytest.mark.parametrize("gram", [2, 5, 10])
def test_finds_all_matches_in_repetitive_texts(spark, gram):
    rng = random.Random(gram)
    items = [
        (n, " ".join(words(rng, size, 2)))
        for n, size in enumerate([7, 9, 10, 11, 25] * 3)
    ]
    texts = [" ".join(words(rng, rng.randrange(60), 2)) for _ in range(150)]
    assert (
        20
        < sum(
            row.contaminated
            for row in check_decontamination(spark, texts, items, gram=gram)
        )
        < 140
    )


def test_handles_edge_case_texts_and_items_with_shuffle_join(spark, as_if_large):
    item = "One two, three four5 fünf six seven eight nine ten"
    items = [
        (10, item),
        (10, item),
        (9, item),
        (2, "É"),
        (3, None),
        (4, "?!"),
        (None, "no id"),
    ]
    texts = [None, "", "...", item.replace(" ", "_\n"), item[:-4], item.upper()]
    rows = check_decontamination(spark, [*texts, "é", "a É", "No ID"], items)
    assert [row.n_hit for row in rows] == [0, 0, 0, 10, 0, 0, 0, 1, 2]
    assert rows[3].item_ids == ["10", "9"]


def test_finds_ngram_at_every_offset_from_start_and_end(spark):
    item = words(random.Random(3), 10)
    texts = [
        " ".join(["x"] * a + item + ["y"] * b) for a in range(20) for b in range(20)
    ]
    assert {
        row.n_hit for row in check_decontamination(spark, texts, [(1, " ".join(item))])
    } == {10}


def test_finds_ngram_at_end_of_long_text(spark):
    long_doc = words(random.Random(0), 200_000)
    items = [(1, " ".join(long_doc[-12:])), (2, " ".join(long_doc[70:73]))]
    assert check_decontamination(spark, [" ".join(long_doc)], items)[0].n_hit == 15


def test_handles_duplicate_rows_conflicting_columns_and_empty_input(spark):
    docs_df = table(
        spark, [(1, "a b"), (1, "a b"), (2, "c"), (None, "c")], DOCUMENT_SCHEMA
    )
    docs_df = add_conflicting_columns(docs_df, "words", "hits", "item_id", "n_hit")
    items_df = add_conflicting_columns(
        table(spark, [(7, "b")], ITEM_SCHEMA), "doc_id", "window"
    )
    assert_same_rows(
        find_contamination(docs_df, items_df).select("doc_id", "n_hit"),
        [(1, 1), (2, 0)],
    )
    assert collect_rows(drop_contaminated(docs_df, items_df), "doc_id", "n_hit") == [
        (2, "own n_hit")
    ]
    assert collect_rows(find_contamination(docs_df, items_df.limit(0)), "n_hit") == [
        (0,),
        (0,),
    ]
    assert find_contamination(docs_df.limit(0), items_df).collect() == []
