"""Verify that table writes, loads and merges are idempotent: reruns lose or duplicate no rows."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id
from assetlife.plans import features, ingestion, sql
from assetlife.sources import ingest, stored
from assetlife.sources.ingest import UploadStore, merge_loads
from assetlife.sources.stored import AppendTable, KeyedTable
from assetlife.sources.uploads import DRIVE_ID_FILES, needs_repartition, parse_uploads
from assetlife.workspace import output_folder, shared_folder
from tests.helpers import assert_same_rows, configured, collect_rows, run_sql, table

UPLOADS_SCHEMA = (
    "upload_id long, dataset string, kind string, split string, body string"
)


def pairs(spark, **values):
    return table(spark, values.items(), "key string, value int")


def make_id_uploads(spark, bodies: dict[int, str | None]):
    return table(
        spark,
        [(i, "drive", "ids", "test", body) for i, body in bodies.items()],
        UPLOADS_SCHEMA,
    )


def test_append_is_idempotent_per_version(spark, tmp_path):
    append_table = AppendTable(spark, str(tmp_path / "a [b] c"))
    for version in (0, 1, 1):
        append_table.append(pairs(spark, a=version), version)
    assert_same_rows(append_table.read(), [("a", 0), ("a", 1)])
    assert collect_rows(append_table.read(before=1)) == [("a", 0)]


def test_reading_unwritten_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        KeyedTable(spark, str(tmp_path), ["key"]).read()


def test_upserts_and_deletes_across_full_rewrites(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), ["key"], max_changes=2)
    expected = {}
    keys = [None, "a", "b", "c"]
    for step in range(8):
        upsert_key = keys[step % 4]
        delete_key = keys[(step + 2) % 4]
        expected[upsert_key] = step
        expected.pop(delete_key, None)
        updates_df = table(spark, [(upsert_key, step)], "key string, value int")
        keyed_table.upsert(
            updates_df, deletes=table(spark, [(delete_key,)], "key string")
        )
        assert_same_rows(
            KeyedTable(spark, str(tmp_path), ["key"]).read(), expected.items()
        )
    assert keyed_table.superseded() == [
        version.folder for version in keyed_table.versions()[:6]
    ]


def test_small_changes_do_not_rewrite_large_table(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), ["key"], max_changes=2)
    expected = {str(i): 0 for i in range(100)}
    keyed_table.upsert(pairs(spark, **expected))
    for step in range(1, 7):
        expected["0"] = step
        del expected[str(step)]
        keyed_table.upsert(
            pairs(spark, **{"0": step}), deletes=pairs(spark, **{str(step): 0})
        )
    assert_same_rows(keyed_table.read(), expected.items())
    assert [version.kind for version in keyed_table.versions()].count("whole") == 1
    assert keyed_table.superseded() == [
        version.folder for version in keyed_table.versions()[1:5]
    ]


def test_rejected_files_and_lines_are_quarantined_with_reason(spark, tmp_path):
    # Synthetic files that are deliberately malformed.
    bodies = {1: "id,serial_number\n1,a\n\n2,b,c\nx,d\n3\n", 2: "id\n1\n", 3: None}
    store = UploadStore(spark, str(tmp_path), DRIVE_ID_FILES)
    store.load(make_id_uploads(spark, bodies))
    assert collect_rows(store.rows()) == [(1, 2, "test", 1, "a")]
    assert_same_rows(
        store.quarantine(),
        [
            (1, 4, "more fields than the header", "2,b,c"),
            (1, 5, "unreadable id", "x,d"),
            (1, 6, "no value for serial_number", "3"),
            (2, 1, "no column serial_number", "id"),
            (3, 1, "empty file", ""),
        ],
    )
    assert_same_rows(
        store.ledger(), [(1, True, 1, 3), (2, False, 0, 0), (3, False, 0, 0)]
    )


def test_large_upload_is_fully_parsed_across_partitions(spark, tmp_path):
    parallelism = spark.sparkContext.defaultParallelism
    body_template = (
        "concat('id,serial_number', repeat(concat('\\n7,', repeat('x', 200)), {}))"
    )

    def write_uploads(path: str, line_count_expr: str):
        exprs = [
            "id",
            "'drive'",
            "'ids'",
            "'test'",
            body_template.format(line_count_expr),
        ]
        uploads_df = spark.range(0, parallelism, numPartitions=parallelism).selectExpr(
            *exprs
        )
        uploads_df.toDF("upload_id", "dataset", "kind", "split", "body").write.parquet(
            path
        )
        return spark.read.parquet(path)

    assert not needs_repartition(write_uploads(str(tmp_path / "even"), "1"))
    skewed_df = write_uploads(str(tmp_path / "uneven"), "IF(id = 0, 50000, 1)")
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        parsed_df = parse_uploads(
            skewed_df, DRIVE_ID_FILES, needs_repartition(skewed_df)
        )
        counts_df = parsed_df.groupBy(spark_partition_id()).agg(
            F.count("id").alias("lines")
        )
        counts = [count for (count,) in collect_rows(counts_df, "lines")]
    assert sum(counts) == 50_000 + parallelism - 1 and max(counts) < 50_000 / 3


def test_late_arriving_upload_does_not_overwrite_newer_rows(spark, tmp_path):
    initial_df = table(spark, [(1, "old"), (2, "old")], "id long, serial_number string")
    target = KeyedTable(spark, str(tmp_path / "merged"), ["id"])
    store = UploadStore(spark, str(tmp_path), DRIVE_ID_FILES)
    for bodies in (
        {9: "id,serial_number\n1,new\n3,new"},
        {5: "id,serial_number\n1,late\n4,late"},
    ):
        store.load(make_id_uploads(spark, bodies))
        result_df = merge_loads(target, initial_df, store).select(
            "id", "serial_number", "action"
        )
    expected = [(1, "new", "updated"), (2, "old", "kept"), (3, "new", "inserted")]
    assert_same_rows(result_df, [*expected, (4, "late", "inserted")])


def test_merge_reads_and_writes_incrementally(spark, tmp_path, monkeypatch):
    initial_df = table(
        spark, [(n, "old") for n in range(100)], "id long, serial_number string"
    )
    target = KeyedTable(spark, str(tmp_path / "merged"), ["id"])
    store = UploadStore(spark, str(tmp_path), DRIVE_ID_FILES)
    ids_per_merge = []
    original_delivered_changes = ingest.delivered_changes

    def spy_delivered_changes(current_df, incoming_df, key):
        ids_per_merge.append(sorted(row.id for row in incoming_df.collect()))
        return original_delivered_changes(current_df, incoming_df, key)

    monkeypatch.setattr(ingest, "delivered_changes", spy_delivered_changes)
    for upload_ids in ([1, 2], [3], []):
        for upload_id in upload_ids:
            store.load(
                make_id_uploads(
                    spark, {upload_id: f"id,serial_number\n{upload_id},new"}
                )
            )
        result_df = merge_loads(target, initial_df, store)
    assert (
        ids_per_merge == [[1, 2], [3]]
        and result_df.filter("action = 'updated'").count() == 3
    )
    assert spark.read.parquet(target.versions()[-1].folder).count() == 1


@pytest.mark.parametrize("name", ["ingest_vehicle_readouts", "drive_history_upsert"])
def test_job_recovers_from_failure_at_each_commit(
    spark, awkward_tables, tmp_path, name
):
    job = getattr(ingestion, name)
    original_touch = stored.touch
    failed_versions = set()

    def fail_once_per_version(session, path):
        version = path.rsplit("-", 1)[0]
        if version not in failed_versions:
            failed_versions.add(version)
            raise OSError("made-up crash")
        original_touch(session, path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(stored, "touch", fail_once_per_version)
        for _ in range(5):
            try:
                job(spark, awkward_tables, output=str(tmp_path))
            except OSError:
                continue
    assert failed_versions
    result_df = job(spark, awkward_tables, output=str(tmp_path))
    assert_same_rows(result_df, run_sql(awkward_tables, sql.get_statement(name))[1])


def test_output_folders_are_unique_and_under_checkpoint_dir(spark):
    assert output_folder(spark).startswith(spark.conf.get("spark.checkpoint.dir") + "/")
    assert output_folder(spark) != output_folder(spark)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))
