"""Tests for cleanup of iteration checkpoints in the shared directory."""

import pytest

from tests.comparing import assert_same_rows
from triloom.files import Location
from triloom.scratch import IterationCheckpointer, materialize


def test_checkpointer_deletes_only_its_own_previous_checkpoints(spark):
    checkpointer = IterationCheckpointer()
    dfs = [materialize(spark.range(3))]
    for _ in range(3):
        dfs.append(checkpointer.store(dfs[-1].selectExpr("2 * id AS id")))
    on_disk = [Location(spark, df.inputFiles()[0]).exists() for df in dfs]
    assert on_disk == [True, False, False, True]
    assert_same_rows(dfs[-1], [[0], [8], [16]])


def test_failed_iteration_leaves_last_checkpoint_readable(spark):
    checkpointer = IterationCheckpointer()
    last_df = checkpointer.store(spark.range(2))
    with pytest.raises(Exception, match="stopped on purpose"):
        checkpointer.store(
            last_df.selectExpr("bigint(raise_error('stopped on purpose')) AS id")
        )
    assert_same_rows(last_df, [[0], [1]])
