"""Per-key aggregations and lookups. Rows are partially aggregated before the shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triloom.functions.logic import column, holds
from triloom.operators.sizing import is_broadcast_sized
from triloom.operators.skew import NO_HOT_KEYS, HotKeys, Key, key_columns, lookup_join


def get_latest_per_key(df: DataFrame, key: Key, order_by: Key) -> DataFrame:
    """Return the row with the greatest ``order_by`` per key. Null is treated as a regular key."""
    keys = key_columns(key)
    value_cols = [column(name) for name in df.columns if name not in keys]
    latest = F.max_by(F.struct(*value_cols), F.struct(*key_columns(order_by)))
    return df.groupBy(*keys).agg(latest.alias("_latest")).select(*keys, "_latest.*")


def collect_sorted_values(
    df: DataFrame, key: Key, value_col: str, output_col: str
) -> DataFrame:
    """Collect each key's values into an ascending array, keeping duplicates and nulls.

    Duplicates are shuffled as a single value with a count.
    """
    keys = key_columns(key)
    value_counts = df.groupBy(*keys, value_col).agg(
        F.count("*").cast("int").alias("_copies")
    )
    runs = F.sort_array(F.collect_list(F.struct(value_col, "_copies")))
    values = F.flatten(
        F.transform(runs, lambda run: F.array_repeat(run[value_col], run["_copies"]))
    )
    return value_counts.groupBy(*keys).agg(values.alias(output_col))


def lookup_by_key(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Key,
    flag_col: str = "found",
    *,
    spread_by: Key | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Left join ``lookup_df``, which must have one row per key; ``flag_col`` indicates a match."""
    flagged = lookup_df.select(F.lit(True).alias(flag_col), "*")
    joined = lookup_join(df, flagged, key, "left", spread_by=spread_by, hot=hot)
    return joined.withColumn(flag_col, holds(F.col(flag_col)))


def anti_join_grouped(grouped: DataFrame, table: DataFrame, key: Key) -> DataFrame:
    """Return the rows of ``grouped`` (one per key) whose key is not in ``table``.

    Spark pushes a plain anti join below the aggregation if it expects to broadcast the table, and
    shuffles the unaggregated rows if it later switches strategy. Here the strategy is chosen once.
    """
    keys = key_columns(key)
    return lookup_join(
        grouped, table.select(*keys).distinct(), keys, "anti", hot=NO_HOT_KEYS
    )


def find_candidate_keys(probe_df: DataFrame, table: DataFrame, key: Key) -> DataFrame:
    """Return distinct keys of a large ``table``, including at least those also in ``probe_df``.

    If the probe keys are small enough to broadcast, only matching rows are shuffled.
    """
    keys = key_columns(key)
    table_keys = table.select(*keys)
    probe_keys = probe_df.select(*keys)
    if is_broadcast_sized(probe_keys):
        table_keys = table_keys.join(F.broadcast(probe_keys), keys, "semi")
    return table_keys.distinct()
