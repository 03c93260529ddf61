"""Build SCD Type 2 version history, with validity intervals, from timestamped updates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triloom.operators.ordering import add_global_rank
from triloom.operators.skew import lookup_join


def build_version_history(
    updates_df: DataFrame, key: str, value_cols: Sequence[str], time_col: str
) -> DataFrame:
    """Return a row per change to a key's values, with ``version``, ``valid_from`` and ``valid_to``.

    ``updates_df`` must have one row per key and time. An update equal to the previous one (using
    null-safe comparison) creates no new version. The current version has a null ``valid_to``.

    Adjacent rows are joined by global rank instead of using a window partitioned by key, so a
    frequently updated key is distributed across many tasks like any other rows.
    """
    state = F.struct(key, *value_cols)
    ranked_df = add_global_rank(
        updates_df.select(key, *value_cols, time_col), key, time_col
    )
    with_previous_df = ranked_df.join(
        _get_values_at_offset(ranked_df, state, -1), "position", "left"
    )
    changes_df = with_previous_df.where(~state.eqNullSafe(F.col("neighbour")))
    versions_df = add_global_rank(
        changes_df.select(key, *value_cols, time_col), key, time_col
    )
    first_positions_df = versions_df.groupBy(key).agg(F.min("position").alias("first"))
    with_first_df = lookup_join(
        versions_df, first_positions_df, key, spread_by="position"
    )
    next_row = F.col("neighbour")
    return with_first_df.join(
        _get_values_at_offset(versions_df, F.struct(key, time_col), 1),
        "position",
        "left",
    ).select(
        key,
        (F.col("position") - F.col("first") + 1).alias("version"),
        *value_cols,
        F.col(time_col).alias("valid_from"),
        F.when(next_row[key] == F.col(key), next_row[time_col]).alias("valid_to"),
    )


def _get_values_at_offset(df: DataFrame, value: Column, offset: int) -> DataFrame:
    """Return, for each ``position``, the value at ``position + offset`` as ``neighbour``."""
    return df.select(
        (F.col("position") - offset).alias("position"), value.alias("neighbour")
    )
