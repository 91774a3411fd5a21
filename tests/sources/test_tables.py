import json
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tabcycle.sources import files, tables
from tabcycle.sources.tables import VersionedParquetTable
from tests.support import get_physical_plan, rows

SCHEMA = "batch string, n int"


@pytest.fixture
def table(workspace):
    return workspace.table("t")


def test_table_does_not_exist_before_first_write(table):
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_write_modes(table, frame):
    table.write(frame(SCHEMA, [("a", 1)]), "append")
    table.write(frame("n int, batch string", [(2, "")]), "append")
    assert rows(table.read()) == [("", 2), ("a", 1)]
    table.write(frame("n int, batch string, extra int", [(3, None, 0)]), "reload")
    assert rows(table.read()) == [(None, 3)]
    table.write(frame("other int", [4]), "replace")
    assert rows(VersionedParquetTable(table.spark, table.path).read(), "other") == [
        (4,)
    ]


def test_compaction_preserves_rows_and_retains_old_files(table, frame):
    table.append(frame(SCHEMA, [("a", 1)]))
    table.append(frame(SCHEMA, [("b", 2)]))
    old_paths = table.live_paths()
    table.compact()
    assert len(table.live_paths()) == 1
    assert rows(table.read()) == [("a", 1), ("b", 2)]
    assert all(Path(path.removeprefix("file:")).exists() for path in old_paths)


def test_failed_replace_leaves_table_unchanged(table, spark):
    table.replace(spark.range(2))
    with pytest.raises(SparkRuntimeException):
        table.replace(
            spark.range(9).select(
                F.when(F.col("id") < 8, F.col("id")).otherwise(F.raise_error("stop"))
            )
        )
    table.append(spark.range(5, 6))
    assert rows(table.read()) == [(0,), (1,), (5,)]


def test_append_with_same_token_is_idempotent_after_compaction(table, frame):
    table.append(frame(SCHEMA, [("a", 1)]), "trigger-1")
    table.compact()
    assert (
        rows(table.append(frame(SCHEMA, [("a", 2)]), "trigger-1"))
        == rows(table.read())
        == [("a", 1)]
    )


def test_replace_batch_overwrites_only_target_batch_and_allows_empty_input(
    table, frame
):
    table.append(frame(SCHEMA, [("a/1", 1), ("b", 2), (None, 3)]))
    table.replace_batch(frame(SCHEMA, [("a/1", 4)]), "batch", "a/1")
    table.replace_batch(frame(SCHEMA, [("a/1", 5)]), "batch", "a/1")
    table.replace_batch(frame(SCHEMA, []), "batch", "b")
    assert rows(table.read()) == [(None, 3), ("a/1", 5)]


def test_read_excludes_replaced_batches_in_single_scan_with_filter_pushdown(
    table, frame
):
    table.append(frame(SCHEMA, [(batch_id, 0) for batch_id in "abc"]))
    for batch_id in "ab":
        table.replace_batch(frame(SCHEMA, [(batch_id, 1)]), "batch", batch_id)
    plan = get_physical_plan(table.read().filter("batch = 'b'"))
    assert plan.count("ReadSchema") == 1 and "EqualTo(batch,b)" in plan
    assert rows(table.read()) == [("a", 1), ("b", 1), ("c", 0)]


def test_micro_batch_appends_are_auto_compacted(table, spark, monkeypatch):
    monkeypatch.setattr(tables, "MERGED_AT_ONCE", 3)
    for trigger in range(14):
        table.append(
            spark.range(trigger, trigger + 1, numPartitions=1), f"trigger-{trigger}"
        )
    assert len(table.live_paths()) <= 5
    assert rows(table.read()) == [(trigger,) for trigger in range(14)]


def test_opening_table_with_long_history_probes_few_commits_and_skips_expired_writes(
    table, spark, monkeypatch
):
    table.append(spark.range(1))
    (commit_path,) = Path(table.path, "_notes").glob("*.json")
    commit = json.loads(commit_path.read_text())
    for version in range(2, 2000):
        commit_path.with_stem(f"{version:08d}").write_text(
            json.dumps({**commit, "number": version, "writes": ["expired"]})
        )
    table.replace(spark.range(1, 2))
    monkeypatch.setattr(files, "exists", exists_spy := Mock(wraps=files.exists))
    assert rows(VersionedParquetTable(spark, table.path).read()) == [(1,)]
    assert exists_spy.call_count < 50


def test_conditional_inserts_skip_existing_batches_and_keys(table, frame):
    table.append_new_batches(frame(SCHEMA, [("a", 1), ("a", 2)]), "batch")
    assert rows(
        table.append_new_batches(frame(SCHEMA, [("a", 3), ("b", 4)]), "batch")
    ) == [("b", 4)]
    assert rows(table.insert_if_absent(frame(SCHEMA, [("c", 4), ("c", 5)]), "n")) == [
        ("c", 5)
    ]
    assert table.read().count() == 4


# Placeholder database URL; these tests check the calls made to Spark's JDBC data source.
URL = "jdbc:postgresql://database.invalid/birds"
