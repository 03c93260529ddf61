"""Exercise large-table code paths on small inputs: shuffle joins, salting and multiple batches."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from triloom.operators import skew

LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "25",
}


@contextmanager
def salting_small_tables() -> Iterator[None]:
    """Lower the hot-key threshold and sample every row so that small tables trigger salting."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(skew, "HOT_KEY_ROWS", 8)
        patch.setattr(skew, "PROBED_SHARE", 1.0)
        yield
