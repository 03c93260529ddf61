"""Test that streaming output is independent of arrival order, batch size and restarts."""

from datetime import datetime

import numpy as np
import pyarrow.parquet as pq
import pytest
from tests.measuring import rows_moved
from triloom.session import configured
from triloom.sinks.warehouse import Append, Warehouse
from triloom.sources.tables import SCHEMAS, read_table_stream
from triloom.streaming import app_store, college, totals

# Each entry is (named query, streaming job, source table, output table).
STREAMS = [
    (
        college.stream_class_ingest,
        college.ingest_classes,
        "landing_lines",
        college.ENROLMENTS,
    ),
    (
        college.stream_instructor_upsert,
        college.upsert_instructors,
        "landing_lines",
        college.INSTRUCTORS,
    ),
    (
        college.stream_enrolment_check,
        college.check_enrolments,
        "landing_lines",
        college.CHECKED_ENROLMENTS,
    ),
    (
        app_store.stream_app_plan_join,
        app_store.match_plans,
        "landing_lines",
        app_store.APP_PLANS,
    ),
    (
        totals.stream_daily_deliveries,
        totals.watch_deliveries,
        "landing_lines",
        totals.DAILY_DELIVERIES,
    ),
    (
        totals.stream_word_count,
        totals.count_arriving_words,
        "documents",
        totals.WORD_COUNTS,
    ),
]


@pytest.mark.parametrize(
    ("job", "output"),
    [
        (college.check_enrolments, college.CHECKED_ENROLMENTS),
        (app_store.match_plans, app_store.APP_PLANS),
    ],
    ids=["enrolments", "plans"],
)
def test_rows_read_per_batch_do_not_grow(
    spark, table, warehouse, tmp_path, job, output
):
    input_dir = tmp_path / "landing_lines.parquet"
    timestamp = datetime(2024, 1, 1)
    input_dir.mkdir()
    for n in range(50):
        files = {
            "class": f"s,C{n},,,",
            "apps": f"a{n},,,,,,,",
            "pricing_plans": f"p,a{49 - n},,1",
        }
        rows = [
            (3 * n + index, feed, f"file{n}", 2, line, timestamp, timestamp)
            for index, (feed, line) in enumerate(files.items())
        ]
        pq.write_table(
            table(SCHEMAS["landing_lines"], *rows).toArrow(), input_dir / f"{n}.parquet"
        )
    reference_df = table("sid string, cno string", ("s", "C0"))
    warehouse.commit(
        Append("students", reference_df), Append("class_rows", reference_df)
    )
    stream_df = read_table_stream(
        spark, str(tmp_path), "landing_lines", files_per_batch=1
    )
    with configured(spark, {"spark.sql.shuffle.partitions": "1"}), rows_moved(
        spark
    ) as metrics:
        job(stream_df, warehouse).awaitTermination()
    assert 0 < metrics["49"] <= metrics["1"]
    assert Warehouse(spark, warehouse.root).table(output).count() == 50
