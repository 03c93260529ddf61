"""Collect Spark task metrics for a block of code from the test session's event log."""

import json
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession


@contextmanager
def rows_moved(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter that is populated with task metrics when the block exits.

    ``read`` counts input rows, ``shuffled`` counts shuffle rows written, and ``bytes`` counts
    shuffle bytes written. ``made`` is the largest output row count of any plan operator.
    Streaming input rows are also counted under their batch ID.
    """
    (log_path,) = Path(spark.conf.get("spark.eventLog.dir")).glob("local-*")
    flush = spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty
    counts = Counter()
    flush()
    with log_path.open() as events:
        events.seek(0, 2)
        yield counts
        flush()
        rows_by_operator, batch_id = Counter(), None
        for event in map(json.loads, events):
            batch_id = event.get("Properties", {}).get(
                "streaming.sql.batchId", batch_id
            )
            if metrics := event.get("Task Metrics"):
                records_read = metrics["Input Metrics"]["Records Read"]
                counts.update({"read": records_read, batch_id: records_read})
                counts["shuffled"] += metrics["Shuffle Write Metrics"][
                    "Shuffle Records Written"
                ]
                counts["bytes"] += metrics["Shuffle Write Metrics"][
                    "Shuffle Bytes Written"
                ]
                for metric in event["Task Info"]["Accumulables"]:
                    if metric.get("Name") == "number of output rows":
                        rows_by_operator[metric["ID"]] += int(metric["Update"])
    counts["made"] = max(rows_by_operator.values(), default=0)
