"""Tests for Store write modes and recovery from interrupted writes."""

from unittest import mock

import pytest
from pyspark.sql.functions import col, raise_error, when

from marketpanel import Store, StoreError
from marketpanel.sources import scratch
from marketpanel.sources import store as store_module
from marketpanel.sources.files import HadoopFileSystem
from marketpanel.sources.scratch import materialize, release
from tests.feeds import collect_rows

SCHEMA = "part int, name string"


class SimulatedJobFailure(Exception):
    """Raised to simulate a job crash."""


def union(stored, updates):
    return stored.unionByName(updates)


def distinct_union(stored, updates):
    return union(stored, updates).distinct()


def fail_during_partition_overwrite():
    """Patch dynamic partition overwrites to write at most one row and then fail."""
    original_overwrite = store_module._overwrite

    def failing_overwrite(df, path, partition_by=None, mode="static"):
        original_overwrite(
            df.limit(1) if mode == "dynamic" else df, path, partition_by, mode
        )
        if mode == "dynamic":
            raise SimulatedJobFailure

    return mock.patch.object(store_module, "_overwrite", failing_overwrite)


def test_replace_overwrites_and_create_if_absent_does_not(spark, store):
    assert store.create_if_absent("numbers", spark.range(3)).count() == 3
    assert store.create_if_absent("numbers", spark.range(9)).count() == 3
    assert store.replace("numbers", spark.range(9)).count() == 9
    assert store.replace("numbers", store.read("numbers").where("id < 2")).count() == 2


def test_tables_are_registered_in_catalog_and_readable_after_drop(spark, tmp_path):
    Store(spark, str(tmp_path / "it's here"), "named").replace(
        "numbers", spark.range(3)
    )
    assert spark.sql("SELECT count(*) FROM named.numbers").first()[0] == 3
    spark.sql("DROP TABLE named.numbers")
    assert (
        Store(spark, str(tmp_path / "it's here"), "named").read("numbers").count() == 3
    )


def test_view_mode_does_not_create_catalog_database(spark, table, tmp_path):
    store = Store(spark, str(tmp_path), "fleeting", as_views=True)
    store.replace_partitions("parts", table(SCHEMA, []), "part", [])
    assert store.read("parts").isEmpty()
    store.replace_partitions("parts", table(SCHEMA, [(1, "a")]), "part", [1])
    assert collect_rows(store.read("parts")) == [(1, "a")]
    assert spark.table("fleeting_parts").count() == 1
    assert not spark.catalog.databaseExists("fleeting")


def test_replace_does_not_drop_managed_table(spark, store):
    store.replace("numbers", spark.range(3))
    spark.range(5).write.saveAsTable(f"{store.database}.precious")
    with pytest.raises(StoreError, match="of its own"):
        store.replace("precious", spark.range(1))
    assert spark.table(f"{store.database}.precious").count() == 5


def test_replace_rejects_table_owned_by_another_store(spark, tmp_path):
    Store(spark, str(tmp_path / "first"), "contested").replace(
        "numbers", spark.range(3)
    )
    with pytest.raises(StoreError, match="of its own"):
        Store(spark, str(tmp_path / "second"), "contested").replace(
            "numbers", spark.range(9)
        )
    assert spark.table("contested.numbers").count() == 3


def test_replace_is_atomic_on_write_failure(spark, store):
    failing_df = spark.range(8).select(
        when(col("id") < 7, 1).otherwise(raise_error("stop"))
    )
    store.replace("old", spark.range(3))
    for name in ("old", "new"):
        with pytest.raises(Exception, match="stop"):
            store.replace(name, failing_df.toDF("id"))
    assert store.read("old").count() == 3
    assert not store.exists("new")
    with pytest.raises(StoreError, match="no table new"):
        store.read("new")


@pytest.mark.parametrize("n_bytes", [0, 20])
def test_table_is_readable_with_truncated_manifest(spark, store, tmp_path, n_bytes):
    store.replace("numbers", spark.range(3))
    manifest = tmp_path / "store" / "numbers" / "manifest.json"
    manifest.write_bytes(manifest.read_bytes()[:n_bytes])
    assert store.read("numbers").count() == 3


def test_merge_is_idempotent_per_change_id(spark, store):
    for change_id in (0, 0, 1, 1):
        store.merge("numbers", spark.range(2), union, change_id)
    assert store.read("numbers").count() == 4


def test_only_specified_partitions_are_replaced_or_cleared(table, store):
    store.replace_partitions(
        "parts", table(SCHEMA, [(1, "a"), (2, "b"), (3, "c")]), "part", [1, 2, 3]
    )
    store.replace_partitions("parts", table(SCHEMA, [(2, "new")]), "part", [2, 3])
    assert collect_rows(store.read("parts")) == [(1, "a"), (2, "new")]


def test_merge_does_not_rewrite_unaffected_partitions(table, store):
    store.merge_partitions(
        "parts", table(SCHEMA, [(1, "a"), (2, "b")]), distinct_union, "part"
    )
    files_before = set(store.read("parts").inputFiles())
    assert store.merge_partitions(
        "parts", table(SCHEMA, [(2, "c")]), distinct_union, "part"
    ) == [2]
    assert [
        "part=1" in path
        for path in files_before & set(store.read("parts").inputFiles())
    ] == [True]


def test_interrupted_merge_can_be_retried_without_data_loss(table, store):
    old_rows = [(1, "a"), (1, "b"), (2, "c")]
    new_rows = [(1, "d"), (3, "e")]
    store.merge_partitions("parts", table(SCHEMA, old_rows), distinct_union, "part")
    with fail_during_partition_overwrite(), pytest.raises(SimulatedJobFailure):
        store.merge_partitions("parts", table(SCHEMA, new_rows), distinct_union, "part")
    with pytest.raises(StoreError, match="half-written"):
        store.read("parts")
    assert collect_rows(store.read("parts", without=[1, 3])) == [(2, "c")]

    store.merge_partitions("parts", table(SCHEMA, new_rows), distinct_union, "part")
    assert collect_rows(store.read("parts")) == sorted(old_rows + new_rows)


def test_rejects_path_traversal_in_table_names_and_partition_values(
    spark, table, store
):
    with pytest.raises(ValueError, match="no name"):
        store.replace("../elsewhere", spark.range(1))
    with pytest.raises(ValueError, match="partition folder"):
        store.replace_partitions("parts", table(SCHEMA, []), "name", ["a/b"])


def test_scratch_space_uses_configured_checkpoint_dir():
    session = mock.Mock()
    session.conf = {scratch.CHECKPOINT_SETTING: "hdfs://cluster/shared"}
    assert scratch._shared_folder(session) == "hdfs://cluster/shared"


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_space_requires_checkpoint_dir_on_cluster(master):
    session = mock.Mock(conf={})
    session.sparkContext = mock.Mock(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(StoreError, match=scratch.CHECKPOINT_SETTING):
        scratch.create_scratch_folder(session)


def test_only_scratch_copies_can_be_released(spark, tmp_path):
    materialized_df = materialize(spark.range(3))
    file_path = materialized_df.inputFiles()[0]
    fs = HadoopFileSystem(spark, str(tmp_path))
    release(materialized_df)
    assert not fs.exists(file_path)
    with pytest.raises(PermissionError):
        fs.remove_temporary_folder(str(tmp_path))
