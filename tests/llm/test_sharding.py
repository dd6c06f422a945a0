from __future__ import annotations

from collections import Counter

import pytest

from assetlife.llm.sharding import assign_shards, write_shards
from tests.helpers import get_physical_plan, collect_rows, table
from tests.llm.corpora import add_conflicting_columns

SOURCES_SCHEMA = "doc_id long, source string"
MIXTURE = {"hot": 1500, "web": 403, "rare": 16, None: 85}


@pytest.fixture(scope="module")
def corpus(spark):
    return table(spark, enumerate(Counter(MIXTURE).elements()), SOURCES_SCHEMA)


@pytest.fixture(scope="module")
def placed(corpus):
    return sorted(assign_shards(corpus, 8).collect())


def test_shards_are_balanced_with_contiguous_slots(placed):
    assert [row.doc_id for row in placed] == list(range(2004))
    for shard in range(8):
        slots = sorted(row.slot for row in placed if row.shard == shard)
        assert slots in (list(range(250)), list(range(251)))


def test_shards_and_shard_halves_are_stratified_by_source(placed):
    counts = Counter((row.shard, row.slot < 125, row.source) for row in placed)
    for source, size in MIXTURE.items():
        for shard in range(8):
            first_half = counts[shard, True, source]
            second_half = counts[shard, False, source]
            assert (
                abs(first_half + second_half - size / 8) <= 2
                and abs(first_half - size / 16) <= 2
            )


def test_assignment_depends_on_seed_but_not_partitioning(corpus, placed, as_if_large):
    assert sorted(assign_shards(corpus.repartition(5), 8).collect()) == placed
    reseeded = sorted(assign_shards(corpus, 8, seed=1).collect())
    assert sum(a.shard == b.shard for a, b in zip(placed, reseeded)) < len(placed) / 4


def test_single_row_sources_are_distributed_across_all_shards(spark):
    rows = [
        (doc_id, f"site{doc_id}" if doc_id < 200 else "hot") for doc_id in range(1000)
    ]
    sharded_df = assign_shards(table(spark, rows, SOURCES_SCHEMA), 4).filter(
        "source <> 'hot'"
    )
    assert (
        min(Counter(collect_rows(sharded_df, "shard"))[shard,] for shard in range(4))
        > 30
    )


def test_assigns_duplicate_and_null_rows_and_preserves_extra_columns(spark):
    df = table(spark, [(1, "a"), (1, "a"), (None, None)], SOURCES_SCHEMA)
    sharded_df = assign_shards(
        add_conflicting_columns(df, "rank", "row", "draw", "a.b", "shard"), 8
    )
    assert sharded_df.columns == [
        "doc_id",
        "source",
        "rank",
        "row",
        "draw",
        "a.b",
        "shard",
        "slot",
    ]
    rows = sharded_df.collect()
    assert len({row.shard for row in rows}) == 3
    assert {(row.rank, row.slot) for row in rows} == {("own rank", 0)}
    assert assign_shards(df.limit(0), 8).collect() == []


def test_written_shards_are_sorted_by_slot(spark, corpus, tmp_path):
    write_shards(assign_shards(corpus, 2), str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards" / "shard=1").glob("*.parquet"))
    slots = [
        row.slot for file in files for row in spark.read.parquet(str(file)).collect()
    ]
    assert slots == list(range(1002))


def test_plan_has_no_python_udfs_or_single_partition_exchange(corpus):
    plan = get_physical_plan(assign_shards(corpus, 8))
    assert not any(node in plan for node in ("Python", "Arrow", "SinglePartition"))
