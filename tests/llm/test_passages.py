from __future__ import annotations

import random
import time
from itertools import combinations, pairwise
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from assetlife.llm import chaining
from assetlife.llm.chaining import (
    GAP_COST,
    align_chain,
    find_best_chains,
    edit_distance,
)
from assetlife.llm.holders import (
    group_matches_by_document,
    first_holders,
    listed_matches,
    pack_matches,
)
from assetlife.llm.passages import remove_passages, find_passages
from assetlife.llm.seeds import PassageSearchConfig, minimizer_seeds
from assetlife.llm.words import TokenizedTexts
from assetlife.settings import TEXT_BYTES_PER_BATCH
from tests.helpers import assert_same_rows, configured, table
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    documents,
    edited,
    add_conflicting_columns,
    words,
)


def full_edit_distance(a: list[str], b: list[str]) -> int:
    row = list(range(len(b) + 1))
    for word_a in a:
        prev_row, row = row, [row[0] + 1]
        for j, word_b in enumerate(b):
            row.append(
                min(prev_row[j] + (word_a != word_b), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def chain_score(chain) -> float:
    gaps = [(b[0] - a[0] - a[2], b[1] - a[1] - a[2]) for a, b in pairwise(chain)]
    if any(min(gap) < 0 for gap in gaps):
        return 0
    return sum(size + 2 for _, _, size in chain) - GAP_COST * sum(map(sum, gaps))


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(*[st.integers(0, 90)] * 2, st.integers(1, 9)), min_size=1, max_size=9
    )
)
def test_first_chain_has_optimal_score(fragments):
    chains = list(find_best_chains(fragments, seed_words=3))
    subsets = (
        s for n in range(len(fragments)) for s in combinations(sorted(fragments), n + 1)
    )
    assert chain_score(chains[0]) == pytest.approx(max(map(chain_score, subsets)))
    assert sorted(fragment for chain in chains for fragment in chain) == sorted(
        fragments
    )


@given(*[st.lists(st.sampled_from("abc"), max_size=12)] * 2)
def test_edit_distance_matches_reference_implementation(a, b):
    assert edit_distance(a, b) == full_edit_distance(a, b)


def test_finds_injected_passages_without_false_positives(spark):
    rng, texts, injected = random.Random(0), [], {}
    boilerplate = words(rng, 14)
    for size, edits in [
        (50, 0),
        (51, 0),
        (700, 0),
        (60, 2),
        (120, 6),
        (900, 45),
        (40, 0),
    ] * 12:
        passage = words(rng, size)
        for copy in (passage, edited(rng, passage, edits)):
            prefix = words(rng, rng.choice([0, 3, 250, 600]))
            texts.append(" ".join(prefix + copy + words(rng, 30) + boilerplate))
        if size >= 50:
            injected[len(texts) - 1] = (" ".join(copy), edits)

    matches = find_passages(documents(spark, texts)).collect()
    assert sorted(row.doc_id for row in matches) == sorted(injected)
    for row in matches:
        copy, edits = injected[row.doc_id]
        target = texts[row.doc_id][row.start : row.end]
        source = texts[row.source_doc_id][row.source_start : row.source_end]
        assert row.source_doc_id == row.doc_id - 1 and row.n_words == len(
            target.split()
        )
        assert target in copy and len(target) >= (0.85 if edits else 1) * len(copy)
        assert row.edits <= edits
        assert row.n_words > 200 or row.edits == full_edit_distance(
            target.split(), source.split()
        )


@pytest.mark.parametrize("size", [50, 60, 100])
def test_finds_short_passages_down_to_min_identity(spark, size):
    # The passages and their edits are synthetic.
    rng, texts = random.Random(size), []
    edit_positions = [
        rng.sample(range(1, size - 1), size * n // 100) for n in (10, 15, 20) * 50
    ]
    for replaced in [
        *edit_positions,
        range(3, size, 5),
        range(3, size, 4)[: size // 5],
    ]:
        passage = words(rng, size)
        copy = ["other" if i in replaced else word for i, word in enumerate(passage)]
        texts += [words(rng, 20) + text + words(rng, 20) for text in (passage, copy)]

    matches = find_passages(documents(spark, texts)).collect()
    pairs = {(row.doc_id, row.source_doc_id) for row in matches}
    assert pairs == {(n + 1, n) for n in range(0, len(texts), 2)}
    for row in matches:
        target = " ".join(texts[row.doc_id])[row.start : row.end].split()
        source = " ".join(texts[row.source_doc_id])[
            row.source_start : row.source_end
        ].split()
        assert len(target) >= 50 and row.identity >= 0.8
        assert row.edits == full_edit_distance(target, source)


def test_frequent_passage_is_attributed_to_first_occurrence(spark, as_if_large):
    rng = random.Random(1)
    passage = words(rng, 70)
    texts = [passage[:40], passage[45:], *(words(rng, 9) + passage for _ in range(300))]
    result_df = find_passages(documents(spark, texts)).select(
        "doc_id", "source_doc_id", "n_words"
    )
    assert_same_rows(result_df, [(doc_id, 2, 70) for doc_id in range(3, 302)])


def test_finds_exact_duplicate_despite_earlier_partial_matches(spark):
    rng, texts = random.Random(4), []
    for size in range(50, 70):
        passage = words(rng, size)
        texts += [passage[:49], passage[-49:], passage, words(rng, size % 3) + passage]
    result_df = find_passages(documents(spark, texts)).select(
        "doc_id", "source_doc_id", "n_words"
    )
    assert_same_rows(result_df, [(4 * n + 3, 4 * n + 2, 50 + n) for n in range(20)])


def test_finds_near_duplicate_despite_earlier_partial_matches(spark):
    # The passages and their edits are synthetic.
    rng, texts, expected = random.Random(6), [], []
    for replaced in [(30,), (9, 30, 52)] * 10:
        passage = words(rng, 60)
        windows = [passage[start : start + 24] for start in range(0, 48, 12)]
        excerpts = rng.choice([[passage[:49], passage[-49:]], windows])
        copy = ["other" if i in replaced else word for i, word in enumerate(passage)]
        texts += [words(rng, 30) + text for text in (*excerpts * 5, passage, copy)]
        expected.append((len(texts) - 1, len(texts) - 2, 60, len(replaced)))
    result_df = find_passages(documents(spark, texts))
    assert_same_rows(
        result_df.select("doc_id", "source_doc_id", "n_words", "edits"), expected
    )


def test_removes_all_duplicate_ngrams_inside_shared_template(spark):
    rng, texts = random.Random(5), []
    for size in range(50, 130, 5):
        header, passage, footer = (words(rng, count) for count in (70, size, 30))
        texts += [
            header + words(rng, size) + footer,
            passage,
            header + passage + footer,
        ]
    df = documents(spark, texts)
    deduplicated_texts = dict(remove_passages(df, find_passages(df)).collect())

    seen = set()
    for doc_id, text in enumerate(texts):
        ngrams = {i: tuple(text[i : i + 50]) for i in range(len(text) - 49)}
        repeated = {
            i + j for i, ngram in ngrams.items() if ngram in seen for j in range(50)
        }
        unique_words = {word for i, word in enumerate(text) if i not in repeated}
        assert set(deduplicated_texts[doc_id].split()) <= unique_words
        seen.update(ngrams.values())


def test_handles_repetitive_and_very_long_texts(spark):
    rng = random.Random(2)
    line = words(rng, 12)
    passage = words(rng, 60)
    long = words(rng, 100_000)
    doubled = passage + words(rng, 100) + passage
    texts = [
        line * 30,
        line * 30,
        ["ha"] * 90,
        ["ha"] * 90,
        passage,
        doubled,
        long,
        long[-99_000:],
    ]
    result_df = find_passages(documents(spark, texts)).select(
        "doc_id", "source_doc_id", "n_words"
    )
    assert_same_rows(
        result_df, [(1, 0, 360), (3, 2, 90), (5, 4, 60), (5, 4, 60), (7, 6, 99_000)]
    )


def test_deduplication_handles_edge_case_rows_conflicting_columns_and_empty_input(
    spark,
):
    passage = " ".join(words(random.Random(3), 55))
    uppercased = "é😀 " + passage.upper().replace(" ", "\n\t") + " end"
    rows = [
        (-1, passage),
        (-1, passage),
        (2, uppercased),
        (3, None),
        (4, ""),
        (None, passage),
    ]
    df = add_conflicting_columns(
        table(spark, rows, DOCUMENT_SCHEMA), "seed", "source", "cuts", "row"
    )
    passages_df = find_passages(df)
    assert_same_rows(
        passages_df, [(2, -1, 3, len(uppercased) - 4, 0, len(passage), 55, 0, 1.0)]
    )
    result_df = remove_passages(df, passages_df)
    assert result_df.columns == df.columns
    assert_same_rows(
        result_df.select("doc_id", "text"), [*rows[:2], (2, "é😀  end"), *rows[3:]]
    )
    assert find_passages(df.limit(0)).collect() == []


def test_multi_pass_search_reduces_peak_shuffle_size_with_same_results(
    spark, monkeypatch
):
    # The passages and their edits are synthetic.
    rng, shuffle_sizes = random.Random(0), []
    originals = [words(rng, 200) for _ in range(10)]
    copies = [[*original[:100], "changed", *original[101:]] for original in originals]
    corpus = documents(spark, [" ".join(text) for text in originals + copies])

    def record_shuffle_size(packed_df, buckets):
        shuffle_sizes.append(packed_df.selectExpr("sum(length(seed))").first()[0] or 0)
        return first_holders(packed_df, buckets)

    monkeypatch.setattr("assetlife.llm.passages.first_holders", record_shuffle_size)
    expected = find_passages(corpus).collect()
    single_pass_size = max(shuffle_sizes)
    shuffle_sizes.clear()
    with configured(spark, {TEXT_BYTES_PER_BATCH.key: "1"}):
        assert_same_rows(find_passages(corpus), expected)
    assert len(expected) == 10 and max(shuffle_sizes) < single_pass_size / 2


def test_search_cleans_up_shuffle_files(spark):
    block_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = [Path(local_dir.getPath()) for local_dir in block_manager.localDirs()]

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in local_dir.glob("*/shuffle_*.data")
        }

    corpus = documents(
        spark, [" ".join(words(random.Random(0), 200))] * 2
    ).localCheckpoint()
    existing_files = list_shuffle_files()
    assert len(find_passages(corpus).collect()) == 1
    deadline = time.monotonic() + 10
    while list_shuffle_files() - existing_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files() - existing_files


def test_short_match_with_reordered_context_is_not_extended(monkeypatch):
    text = [b"w%d" % i for i in range(140)]
    reordered = text[:60][::-1] + text[60:80] + text[80:][::-1]
    monkeypatch.setattr(
        "assetlife.llm.chaining._after_one_edit", lambda *_: pytest.fail("edited")
    )
    assert align_chain(text, reordered, [(60, 60, 17)], 50, 0.8, 68) == []


def test_pruning_short_matches_does_not_change_results(monkeypatch):
    rng, cases = random.Random(11), []
    for _ in range(300):
        prefix, core, suffix = (words(rng, rng.randrange(12, 35)) for _ in range(3))
        new_prefix, new_suffix = (
            edited(rng, side, rng.randrange(11)) for side in (prefix, suffix)
        )
        chain = [(len(prefix), len(new_prefix), len(core) - 3)]
        cases.append(
            (prefix + core + suffix, new_prefix + core + new_suffix, chain, 50, 0.8, 68)
        )
    alignments = [align_chain(*case) for case in cases]
    monkeypatch.setattr("assetlife.llm.chaining._can_grow", lambda *_: True)
    assert alignments == [align_chain(*case) for case in cases]
    assert any(alignments) and not all(alignments)


def test_alignment_step_count_is_independent_of_chain_count(monkeypatch):
    text = np.arange(60)
    calls = []
    step_fn = chaining._after_one_edit
    pair = np.append(text, np.where(text % 10 == 5, 99, text))
    monkeypatch.setattr(
        chaining, "_after_one_edit", lambda *args: calls.append(1) or step_fn(*args)
    )

    def count_steps(n_chains: int) -> int:
        calls.clear()
        starts = 120 * np.arange(n_chains)
        lengths = np.ones(n_chains, int)
        bounds = starts + [[0], [60], [60], [120]]
        fragments = np.stack((starts + 26, starts + 86, 6 * lengths))
        actual = chaining.align_chains(
            np.tile(pair, n_chains), bounds, fragments, lengths, 50, 0.8, 68
        )
        assert actual.tolist() == [
            list(range(n_chains)),
            *bounds.tolist(),
            [6] * n_chains,
        ]
        return len(calls)

    assert count_steps(500) == count_steps(1)


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(["a", "A", "é", "\0", " ", "\n", "b" * 8, "c" * 31]))
    )
)
def test_tokens_map_one_to_one_to_hashes_and_ids(text_parts):
    texts = ["".join(parts) for parts in text_parts]
    tokenized = TokenizedTexts.of(pa.array(texts, pa.string()))
    expected = [text.encode().lower().split() for text in texts]
    assert np.diff(tokenized.offsets).tolist() == list(map(len, expected))
    tokens = [word for text in expected for word in text]
    for ids in (tokenized.hashes(), tokenized.numbers(np.arange(len(tokens)))):
        assert (
            len(set(zip(tokens, ids, strict=True))) == len(set(tokens)) == len(set(ids))
        )


@pytest.mark.parametrize(
    "search", [PassageSearchConfig(), PassageSearchConfig(min_identity=0.95)]
)
def test_seeds_are_partitioned_across_passes(search):
    texts = [" ".join(words(random.Random(0), 300) * 2), "", "ha " * 40]
    batch = pa.record_batch({"doc_id": [0, 1, 2], "text": texts})
    all_seeds = minimizer_seeds(batch, search).to_pylist()
    passes = [
        minimizer_seeds(batch, search, pass_index, 3).to_pylist()
        for pass_index in range(3)
    ]
    assert [{row["seed"] % 3 for row in rows} for rows in passes] == [{0}, {1}, {2}]
    get_key = itemgetter("doc_id", "at")
    assert sorted(get_key(row) for rows in passes for row in rows) == sorted(
        map(get_key, all_seeds)
    )


def test_packed_matches_are_grouped_by_document_and_sorted(spark):
    rng = random.Random(7)
    rows = [tuple(rng.randrange(-3, 9) for _ in range(4)) for _ in range(900)]
    rows = [
        (doc_id << 40, abs(pos), src << 40, abs(src_pos))
        for doc_id, pos, src, src_pos in rows
    ]
    df = table(spark, rows, "doc_id long, at int, source long, source_at int")
    packed_df = pack_matches(df.repartition(2), 3)
    assert packed_df.count() <= 6
    expected = {}
    for doc_id, *match in sorted(rows):
        expected.setdefault(doc_id, []).extend(match)
    batches = listed_matches(
        group_matches_by_document(packed_df, 3).toArrow().to_batches()
    )
    actual = [tuple(row.values()) for batch in batches for row in batch.to_pylist()]
    assert sorted(actual) == list(expected.items())
