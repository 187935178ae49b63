"""Tests for output folders, folder listings, the shared folder and resumable stages."""

from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col

from landloom import runtime
from landloom.plans import stages
from landloom.sources import files, folders, store
from landloom.sources.store import TableWrite, Store
from tests.support import made_up
from tests.support.outputs import local, get_physical_plan


def ids(table_store):
    return sorted(row.id for row in table_store.read("numbers").collect())


def test_failed_job_preserves_previous_tables(spark, tmp_path):
    first_version = store.save(str(tmp_path), numbers=spark.range(3))
    failing_df = spark.range(9).filter("if(id = 8, raise_error('no'), true)")
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        store.save(str(tmp_path), numbers=spark.range(5), more=failing_df)

    assert ids(Store(spark, str(tmp_path))) == [0, 1, 2]
    second_version = store.save(str(tmp_path), numbers=spark.range(1))
    assert (
        ids(first_version),
        ids(second_version),
        len(second_version.superseded()),
    ) == ([0, 1, 2], [0], 2)


def test_update_writes_only_changed_rows(spark, tmp_path):
    numbers_df = spark.range(40).withColumn("key", col("id") % 3 - 1)
    old_version = store.save(
        str(tmp_path), numbers=numbers_df.filter("id < 9"), other=spark.range(1)
    )
    with store.update(spark, str(tmp_path)) as transaction:
        transaction.write(
            numbers=TableWrite(
                numbers_df.filter("id = 30"), spark.range(-1, 1).toDF("key")
            )
        )

    new_version = Store(spark, str(tmp_path))
    assert ids(new_version) == [2, 5, 8, 30]
    assert (
        new_version.parts("numbers")[0] == old_version.parts("numbers")[0]
        and "other" in new_version
    )


def test_repeated_updates_are_compacted(spark, tmp_path):
    for i in range(14):
        with store.update(spark, str(tmp_path)) as transaction:
            batch_df = spark.range(10 * i, 10 * i + 10, numPartitions=1)
            transaction.write(
                numbers=TableWrite(batch_df, spark.range(5 * i, 5 * i + 1))
            )
        assert len(transaction.parts("numbers")) <= 3
    assert ids(transaction) == [n for n in range(140) if n % 5 or not 0 < n < 70]


def test_fingerprint_depends_on_content_not_partitioning(spark):
    df = spark.range(100)
    assert runtime.fingerprint(df, "a") == runtime.fingerprint(df.repartition(7), "a")
    distinct_inputs = (
        (df, "a"),
        (df, "b"),
        (df.union(df), "a"),
        (spark.range(1, 101), "a"),
    )
    assert len({runtime.fingerprint(*args) for args in distinct_inputs}) == 4


def test_listing_includes_hidden_and_empty_files(spark, tmp_path):
    rows = made_up.shard_files()
    folder = made_up.write_folder(rows, tmp_path / "a folder %41")
    recursive_df, top_level_df = (
        folders.list_folder(spark, folder, recursive) for recursive in (True, False)
    )

    assert {(row.path, row.size_bytes) for row in recursive_df.collect()} == {
        (path, len(data)) for path, _, data in rows
    }
    content_rows = folders.read_file_contents(
        top_level_df, folder, {"content": "path"}
    ).collect()
    assert {row.path: row.content for row in content_rows} == {
        path: data for path, _, data in rows if "/" not in path
    }


def test_failed_write_leaves_no_partial_file(tmp_path):
    (tmp_path / "taken" / "inner").mkdir(parents=True)
    with pytest.raises(OSError):
        files.write_bytes(f"{tmp_path}/taken", b"content")
    assert [path.name for path in tmp_path.iterdir()] == ["taken"]


def test_cluster_uses_and_requires_shared_dir():
    mock_spark = Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    mock_spark.conf.get.return_value = "hdfs://nodes/shared/"
    assert runtime.get_unique_work_dir(mock_spark, "job").startswith(
        "hdfs://nodes/shared/job-"
    )

    mock_spark.conf.get.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(mock_spark)


@pytest.mark.parametrize(
    ("n_rows", "join"), [(10, "BroadcastHashJoin"), (11, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_row_limit(spark, monkeypatch, n_rows, join):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_ROWS", 10)
    assert join in get_physical_plan(
        spark.range(100).join(runtime.materialize_lookup(spark.range(n_rows)), "id")
    )


def test_stages_resume_only_an_unfinished_run_with_the_same_settings(spark, tmp_path):
    build_calls = []

    def run_job(setting, interrupt=False):
        with stages.resumable(spark, str(tmp_path), setting) as stage:
            assert local(stage("first", lambda _: build_calls.append(setting))).is_dir()
            if interrupt:
                raise InterruptedError

    for setting in ("a", "a", "b"):
        with pytest.raises(InterruptedError):
            run_job(setting, interrupt=True)
    run_job("b")
    assert build_calls == ["a", "b"]
    run_job("b")
    assert build_calls == ["a", "b", "b"]
