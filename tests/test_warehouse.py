"""Tests for warehouse commits and merged tables."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from triloom.sinks.merged import MergedTable
from triloom.sinks.warehouse import (
    Append,
    ConcurrentChangeError,
    Drop,
    Rename,
    Replace,
    Warehouse,
)


def test_append_resolves_columns_by_name(table, warehouse):
    warehouse.commit(Append("t", table("a bigint, b string", (1, "x"))))
    warehouse.commit(Append("t", table("b string, a int", ("y", 2))))
    warehouse.commit(Append("t", table("a int", [3])))
    assert_same_rows(warehouse.table("t"), [(1, "x"), (2, "y"), (3, None)])


def test_append_rejects_new_columns_unless_schema_evolution_is_enabled(
    table, warehouse
):
    warehouse.commit(Append("t", table("a int", [1])))
    with pytest.raises(ValueError, match="no column b"):
        warehouse.commit(Append("t", table("b int", [2])))
    warehouse.commit(Append("t", table("b int", [2]), widen=True))
    assert_same_rows(warehouse.table("t"), [(1, None), (None, 2)])


def test_table_can_be_overwritten_from_its_own_snapshot(table, warehouse):
    warehouse.commit(Append("t", table("a int", [1])), Append("old", table("a int")))
    snapshot_df = warehouse.table("t")
    warehouse.commit(Replace("t", snapshot_df.select(F.col("a").cast("string"))))
    warehouse.commit(Drop("old"), Rename("t", to="u"))
    assert_same_rows(snapshot_df, [[1]])
    assert {name: df.collect() for name, df in warehouse.tables().items()} == {
        "u": [("1",)]
    }


def test_failed_write_rolls_back_entire_commit(spark, table, warehouse):
    failing_df = spark.range(1).select(F.raise_error("no luck").cast("int").alias("a"))
    with pytest.raises(Exception, match="no luck"):
        warehouse.commit(Append("good", table("a int", [1])), Append("bad", failing_df))
    assert not Warehouse(spark, warehouse.root).tables()


def test_named_commit_is_idempotent(spark, table, warehouse):
    for value in (1, 2):
        df = table("_id int, _change string", (value, "noted"))
        written = Warehouse(spark, warehouse.root).commit(
            Append("t", df), change="first"
        )
        assert_same_rows(written["t"], [(1, "noted")])
    warehouse.refresh()
    assert_same_rows(warehouse.table("t"), [[1]])


def test_stale_writer_raises_concurrent_change_error(spark, table, warehouse):
    Warehouse(spark, warehouse.root).commit(Append("t", table("a int", [1])))
    with pytest.raises(ConcurrentChangeError):
        warehouse.commit(Replace("t", table("a int", [2])))


def test_manifest_size_stays_bounded_across_appends(
    spark, table, warehouse, monkeypatch
):
    monkeypatch.setattr("triloom.sinks.warehouse._FOLDERS_PER_MANIFEST", 2)
    for i in range(7):
        warehouse.commit(Append("t", table("a int", [i])))
    warehouse.commit(Rename("t", to="u"))
    latest_manifest = max(Path(warehouse.root, "manifests").glob("0*.json"))
    assert latest_manifest.read_text().count("tables/t-") <= 2
    assert_same_rows(
        Warehouse(spark, warehouse.root).table("u"), [[i] for i in range(7)]
    )


def test_merged_table_compacts_when_max_pending_is_exceeded(table, warehouse):
    totals = MergedTable(
        "t", lambda df: df.groupBy("k").sum("n").toDF("k", "n"), max_pending=2
    )
    folder_counts = []
    for _ in range(5):
        warehouse.commit(
            totals.update(warehouse, table("k string, n bigint", ("x", 1), ("x", 1)))
        )
        folder_counts.append(len(warehouse.folders("t")))
    assert folder_counts == [1, 2, 3, 1, 2]
    assert_same_rows(totals.read(warehouse), [("x", 10)])
