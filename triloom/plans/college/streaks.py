"""Top-grade streaks, as an example of a user-defined aggregation over ordered groups."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from triloom.catalog import query
from triloom.operators.user_logic import GroupAggregator, Record, reduce_groups
from triloom.sources.tables import read_table

TOP_GRADES = ("A", "A-")

# Partial aggregate of consecutive records: (count, prefix streak, longest streak, suffix streak).
StreakState = tuple[int, int, int, int]


def summarise_grades(records: Iterator[Record]) -> StreakState:
    count = prefix = longest = suffix = 0
    for record in records:
        count += 1
        suffix = suffix + 1 if record["grade"] in TOP_GRADES else 0
        longest = max(longest, suffix)
        if suffix == count:
            prefix = count
    return count, prefix, longest, suffix


def join_stretches(earlier: StreakState, later: StreakState) -> StreakState:
    """Merge two adjacent partial aggregates, combining any streak that spans their boundary."""
    count, prefix, longest, suffix = earlier
    later_count, later_prefix, later_longest, later_suffix = later
    boundary_streak = suffix + later_prefix
    return (
        count + later_count,
        boundary_streak if prefix == count else prefix,
        max(longest, boundary_streak, later_longest),
        boundary_streak if later_suffix == later_count else later_suffix,
    )


def streak_row(student: Record, state: StreakState) -> list[Record]:
    count, _, longest, _ = state
    return [{**student, "records": count, "longest_run": longest}]


@query
def user_group_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each student's longest top-grade streak in load order, using a Python aggregator."""
    grades = read_table(spark, data_dir, "class_rows").select("sid", "row_no", "grade")
    aggregator = GroupAggregator(summarise_grades, join_stretches, streak_row)
    schema = "sid string, records bigint, longest_run bigint"
    return reduce_groups(grades, "sid", "row_no", aggregator, schema)
