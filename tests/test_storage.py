from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from fleetgauge.storage import (
    TEXT_COMPRESSION_OPTIONS,
    discarding_scratch,
    materialize,
    materialize_with_count,
    scratch_folder,
)
from tests.comparison import collect_sorted_tuples
from tests.conditions import session_settings, stopped_at_commit


def ids(df) -> list[int]:
    return [value for (value,) in collect_sorted_tuples(df, "id")]


def test_tables_and_marks_commit_atomically(spark, store):
    with store.transaction():
        store.append("numbers", spark.range(2))
        store.marks["cursor"] = 1
        assert ids(store.read("numbers")) == [0, 1]
        assert (store.reopen().tables(), store.reopen().marks) == ([], {})
    assert (ids(store.reopen().read("numbers")), store.reopen().marks) == (
        [0, 1],
        {"cursor": 1},
    )


def test_failed_commit_rolls_back_transaction(spark, store):
    with store.transaction():
        store.append("numbers", spark.range(2))
    with stopped_at_commit(), store.transaction():
        store.replace("numbers", spark.range(5))
        store.marks["cursor"] = 4
    for store_instance in (store, store.reopen()):
        assert (ids(store_instance.read("numbers")), store_instance.marks) == (
            [0, 1],
            {},
        )


def test_overwriting_table_from_itself_preserves_existing_files(spark, store, tmp_path):
    with store.transaction():
        original_df = store.append("numbers", spark.range(2))
    original_files = set(tmp_path.rglob("*"))
    with store.transaction():
        store.replace(
            "numbers", store.read("numbers").withColumn("id", F.col("id") + 10)
        )
    assert (ids(original_df), ids(store.read("numbers"))) == ([0, 1], [10, 11])
    assert original_files <= set(tmp_path.rglob("*"))


def test_partitions_are_read_and_replaced_independently(spark, store):
    partition_expr = F.floor(F.col("id") / 10)
    assert store.append_partitions(
        "numbers", spark.range(-5, 25, 10), partition_expr
    ) == [-1, 0, 1]
    store.replace_partitions("numbers", spark.range(2), partition_expr, [0, 1])
    assert ids(store.read("numbers")) == [-5, 0, 1]
    assert ids(store.read("numbers", partitions=[-1, 7])) == [-5]


def test_reading_missing_table_raises_unless_schema_is_given(store):
    assert store.read("numbers", "id bigint").isEmpty()
    with pytest.raises(LookupError):
        store.read("numbers")


def test_rejects_concurrent_writer(store):
    stale_store = store.reopen()
    with store.transaction():
        store.marks["owner"] = "first"
    with pytest.raises(RuntimeError, match="another job"), stale_store.transaction():
        stale_store.marks["owner"] = "second"
    assert store.reopen().marks == {"owner": "first"}


def test_compaction_merges_by_generation_and_empty_folders_are_not_listed(
    spark, store, monkeypatch
):
    monkeypatch.setattr("fleetgauge.storage.MERGE_WIDTH", 3)
    folder_counts = []
    for number in range(10):
        store.append_text(
            "lines", spark.range(number, min(number + 1, 9)).selectExpr("string(id)")
        )
        store.merge_small_folders("lines")
        folder_counts.append(len(store.folders("lines")))
    assert folder_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 1]
    assert collect_sorted_tuples(spark.read.text(store.folders("lines"))) == [
        (str(number),) for number in range(9)
    ]


def test_compacting_compressed_and_plain_text_preserves_rows_and_compression(
    spark, store, monkeypatch
):
    monkeypatch.setattr("fleetgauge.storage.MERGE_WIDTH", 2)
    lines_df = spark.range(0, 1_000, 1, 1).selectExpr("concat('é', md5(string(id)))")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        store.append_text("lines", lines_df, compressed=True)
        store.append_text("lines", lines_df)
        store.merge_small_folders("lines")
        compacted_df = spark.read.options(**TEXT_COMPRESSION_OPTIONS).text(
            store.folders("lines")
        )
        assert collect_sorted_tuples(compacted_df) == collect_sorted_tuples(
            lines_df.union(lines_df)
        )
    assert {Path(file).suffix for file in compacted_df.inputFiles()} == {".zstd"}


def test_reopen_finds_latest_version_and_noop_transaction_creates_no_version(store):
    for number in [*range(1, 40), 39]:
        with store.transaction():
            store.marks["number"] = number
        assert store.reopen().version == store.reopen().marks["number"] == number


def test_scratch_cleanup_only_deletes_data_materialized_inside_block(spark):
    outer_df = materialize(spark.range(2))
    with discarding_scratch(spark):
        inner_df = materialize(outer_df)
    assert ids(outer_df) == [0, 1]
    assert not any(Path(urlparse(file).path).exists() for file in inner_df.inputFiles())


def test_materialized_rows_are_not_recomputed(spark):
    df, count = materialize_with_count(
        spark.range(3).selectExpr("reflect('java.util.UUID', 'randomUUID') AS id")
    )
    assert count == 3
    assert ids(df) == ids(df)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock(
        **{
            "sparkContext.master": "yarn",
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.conf.get.return_value = "hdfs:///shared/"
    assert scratch_folder(cluster_session, "rows").startswith(
        "hdfs:///shared/fleetgauge/rows-"
    )
    cluster_session.conf.get.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(cluster_session, "rows")
