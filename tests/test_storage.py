from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit

from presstally import filesystem, workspace
from presstally.sources.versioned import VersionedTable, read_snapshot, additive_schema
from tests.builders import collect_sorted, table
from tests.stops import stop_before_commit

SCHEMA = "key string, value int"


@pytest.fixture
def reopen(spark, tmp_path):
    def open_table():
        return VersionedTable(spark, str(tmp_path / "table"), SCHEMA, col("key"))

    open_table().commit(
        "first", table(spark, SCHEMA, [("a", 1), ("b", 2), ("c", 3), ("d", 4)])
    )
    return open_table


def test_new_table_is_empty(spark, tmp_path):
    new_table = VersionedTable(spark, str(tmp_path / "new"), SCHEMA, col("key"))
    assert (
        new_table.batches,
        new_table.read().columns,
        new_table.read().collect(),
    ) == ((), ["key", "value"], [])


def test_commit_overwrites_clears_and_appends_only_affected_partitions(spark, reopen):
    untouched_files = reopen().read(["d"]).inputFiles()
    reopen().commit(
        "second", table(spark, SCHEMA, [("a", 5), ("c", 6)]), replacing=["a", "b"]
    )
    assert collect_sorted(reopen().read()) == [("a", 5), ("c", 3), ("c", 6), ("d", 4)]
    assert collect_sorted(reopen().read(["a", "b"], before="second")) == [
        ("a", 1),
        ("b", 2),
    ]
    assert reopen().read(["d"]).inputFiles() == untouched_files
    assert [len(reopen().live_folders(num_versions)) for num_versions in (1, 2)] == [
        4,
        6,
    ]


def test_growing_partition_is_compacted_into_one_directory(spark, reopen, monkeypatch):
    monkeypatch.setattr("presstally.sources.versioned.MAX_FOLDERS_PER_PART", 2)
    for value in (5, 6):
        reopen().commit(f"add-{value}", table(spark, SCHEMA, [("a", value)]))
    assert collect_sorted(reopen().read(["a"])) == [("a", 1), ("a", 5), ("a", 6)]
    assert len(reopen().live_folders(1)) == 4


def test_appended_deltas_are_summed_on_read(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("presstally.sources.versioned.MAX_FOLDERS_PER_PART", 2)
    totals = VersionedTable(
        spark, str(tmp_path), additive_schema("key string", "value"), lit("all")
    )
    for batch_id, deltas in enumerate(
        [[("a", 1), ("b", 2)], [("a", 2), ("b", -2)], [("a", 4)]]
    ):
        totals.commit(str(batch_id), table(spark, SCHEMA, deltas))
    assert collect_sorted(totals.read(before="2")) == [("a", 3)]
    assert (
        collect_sorted(totals.read())
        == collect_sorted(read_snapshot(spark, str(tmp_path)))
        == [("a", 7)]
    )
    assert collect_sorted(spark.read.parquet(*totals.live_folders(1))) == [
        ("a", 3),
        ("a", 4),
    ]


def test_writer_deletes_only_its_own_superseded_directories(spark, reopen, monkeypatch):
    monkeypatch.setattr("presstally.sources.versioned.KEPT_VERSIONS", 1)
    writer, data_files = reopen(), []
    for value in (5, 6, 7):
        data_files += writer.read(["a"]).inputFiles()
        writer.commit(
            f"set-{value}", table(spark, SCHEMA, [("a", value)]), replacing=["a"]
        )
    assert [filesystem.exists(spark, file) for file in data_files] == [
        True,
        False,
        True,
    ]
    assert collect_sorted(writer.read(["a"], before="set-7")) == [("a", 6)]


def test_commit_is_idempotent_per_batch_id(spark, reopen):
    reopen().commit("first", table(spark, SCHEMA, [("a", 9)]))
    assert (reopen().batches, reopen().read().count()) == (("first",), 4)


def test_failure_before_commit_leaves_table_unchanged(spark, reopen):
    updates_df = table(spark, SCHEMA, [("a", 5)])
    with stop_before_commit("second"):
        reopen().commit("second", updates_df, replacing=["a"])
    assert collect_sorted(reopen().read(["a"])) == [("a", 1)]
    reopen().commit("second", updates_df, replacing=["a"])
    assert collect_sorted(reopen().read(["a"])) == [("a", 5)]


def test_commit_from_stale_writer_is_rejected(spark, reopen):
    stale_writer = reopen()
    concurrent_writer = reopen()
    concurrent_writer.commit("fast", table(spark, SCHEMA, [("a", 5)]))
    with pytest.raises(FileExistsError):
        stale_writer.commit("slow", table(spark, SCHEMA, [("a", 6)]))
    assert collect_sorted(reopen().read(["a"])) == [("a", 1), ("a", 5)]


def test_scratch_context_cleans_up_only_its_own_tables(spark):
    persistent_dir = workspace.new_folder(spark, "lasting")
    with workspace.scratch(spark):
        temp_df = workspace.materialize(spark.range(3))
        persistent_df = workspace.materialize(temp_df, persistent_dir)
    assert not any(filesystem.exists(spark, file) for file in temp_df.inputFiles())
    assert persistent_df.count() == 3


def fake_cluster_session(conf):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_workspace_uses_configured_checkpoint_dir():
    session = fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert workspace.new_folder(session, "x").startswith("hdfs:///shared/presstally/x-")


def test_workspace_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(fake_cluster_session({}))
