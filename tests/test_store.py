"""Tests for Store and scratch storage."""

from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from basketlens.sources import store as store_module
from basketlens.sources.scratch import (
    materialize,
    materialize_with_cleanup,
    release,
    new_scratch_path,
    short_lived_scratch,
)
from basketlens.sources.store import Append, Replace, Store, Upsert
from tests.support import assert_rows_equal, create_df


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_df(spark, pairs, "key BIGINT, value STRING")


def test_commits_apply_in_order_and_persist_after_reopening(spark, tmp_path, rows):
    root = tmp_path / "with space [and] {braces}"
    store = Store(spark, root)
    store.commit({"t": Upsert(rows((1, "a"), (2, "b"), (2, "c")), ["key"])})
    store.commit({"t": Append(rows((3, "d")))})
    store.commit({"t": Upsert(rows((2, "e")), ["key"], delete=rows((3, None)))})
    store.commit({"t": Append(rows((3, "f")))})
    assert_rows_equal(Store(spark, root).read("t"), [(1, "a"), (2, "e"), (3, "f")])


def test_failed_commit_leaves_tables_and_metadata_unchanged(spark, store, rows):
    store.commit({"t": Replace(rows((1, "old")))}, {"progress": 1})
    failing_df = spark.range(1).selectExpr(
        "CAST(raise_error('disk full') AS STRING) AS value"
    )
    with pytest.raises(PySparkException, match="disk full"):
        store.commit(
            {"t": Replace(rows((1, "new"))), "u": Replace(failing_df)}, {"progress": 2}
        )
    reopened = Store(spark, store.root)
    assert_rows_equal(reopened.read("t"), [(1, "old")])
    assert "u" not in reopened and reopened.note("progress") == 1


def test_reader_keeps_snapshot_and_old_directory_is_listed_as_unused(store, rows):
    snapshot_df = store.publish("t", rows((1, "old")))
    old_dir = store.folder("t")
    store.publish("t", rows((1, "new")))
    assert_rows_equal(snapshot_df, [(1, "old")])
    assert store.unused_folders() == [old_dir]


def test_concurrent_writer_is_rejected(spark, store, rows):
    second_writer = Store(spark, store.root)
    store.publish("t", rows((1, "first")))
    with pytest.raises(FileExistsError):
        second_writer.publish("t", rows((1, "second")))
    assert_rows_equal(Store(spark, store.root).read("t"), [(1, "first")])


def test_upserts_over_limit_are_compacted_into_one_directory(
    store, rows, monkeypatch, set_conf
):
    set_conf("spark.sql.shuffle.partitions", "1")
    monkeypatch.setattr(store_module, "MAX_UPSERTS", 2)
    for step in range(4):
        store.commit({"t": Upsert(rows((step % 3, str(step))), ["key"])})
    assert_rows_equal(
        store.spark.read.parquet(store.folder("t")), [(0, "3"), (1, "1"), (2, "2")]
    )


def test_csv_round_trip_preserves_edge_case_strings(store, rows):
    texts = [
        None,
        "",
        " padded ",
        'a,"b"',
        "back\\slash\\",
        "two\nlines",
        "#note",
        "特選",
    ]
    store.commit({"t": Replace(rows(*enumerate(texts)), csv=True)})
    assert_rows_equal(store.read("t"), enumerate(texts))


def test_missing_table_error_includes_table_name(store):
    with pytest.raises(LookupError, match="'products'"):
        store.read("products")


def test_scratch_path_is_under_checkpoint_directory(spark):
    assert new_scratch_path(spark).startswith(spark.conf.get("spark.checkpoint.dir"))


def test_cluster_requires_checkpoint_directory():
    context = Mock(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}))


def test_scratch_scope_deletes_only_its_own_files(spark):
    outer_df = materialize(spark.range(3))
    with short_lived_scratch(spark):
        scope_dir = Path(new_scratch_path(spark)).parent
        materialize(spark.range(3))
        assert any(scope_dir.iterdir())
    assert not scope_dir.exists() and outer_df.count() == 3


def test_only_scratch_tables_can_be_released(spark, store):
    scratch_df = materialize_with_cleanup(
        spark, lambda: materialize(spark.range(3)).filter("id > 0")
    )
    scratch_dir = Path(scratch_df.inputFiles()[0].removeprefix("file://")).parent
    assert scratch_df.count() == 2
    release(scratch_df)
    assert not scratch_dir.exists()
    with pytest.raises(KeyError):
        release(store.publish("t", spark.range(1)))


def test_csv_without_multiline_values_is_splittable(spark, store, set_conf):
    set_conf("spark.sql.files.maxPartitionBytes", "2000")
    source_df = spark.range(1000, numPartitions=1).selectExpr("id", "'a,b' AS text")
    store.commit({"t": Replace(source_df, csv=True)})
    result_df = store.read("t").filter("text = 'a,b'")
    assert (
        result_df.count() == 1000
        and result_df.selectExpr("spark_partition_id()").distinct().count() > 1
    )
