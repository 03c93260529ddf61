"""Single-pass approximate aggregations using mergeable sketches, with a bounded shuffle size."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triloom.functions.logic import column
from triloom.operators.rows import union_all
from triloom.operators.skew import Key, key_columns
from triloom.sources.literals import to_single_column_table

# 2^14 registers give a standard error of 0.8%.
_CARDINALITY_PRECISION = 14
# A quantile's rank error is at most the number of values divided by this.
_QUANTILE_ACCURACY = 1_000
# Partial sketches are first merged in this many groups, so no single task receives them all.
_MERGE_GROUPS = 256


def profile_columns(df: DataFrame) -> DataFrame:
    """Return exact row and null counts and an approximate distinct count for each column."""

    def build_summary(name: str) -> Column:
        value = column(name)
        # Hash first so the sketch accepts any data type and does not skip empty strings.
        hashed = F.when(value.isNotNull(), F.xxhash64(value))
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(value.isNull()).alias("null_count"),
            F.hll_sketch_agg(hashed, _CARDINALITY_PRECISION).alias("sketch"),
        )

    summaries_df = df.groupBy(_merge_group_id()).agg(
        F.array(*map(build_summary, df.columns)).alias("all")
    )
    column_names_df = to_single_column_table(
        df.sparkSession, df.columns, "column_name string"
    )
    counts = [
        F.zeroifnull(F.sum(name)).alias(name) for name in ("row_count", "null_count")
    ]
    return (
        union_all([column_names_df, summaries_df.select(F.inline("all"))])
        .groupBy("column_name")
        .agg(
            *counts,
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_estimate"),
        )
    )


def find_frequent_values(df: DataFrame, value_col: str, min_share: float) -> DataFrame:
    """Find values that make up at least ``min_share`` of non-null rows, with a count ``estimate``.

    Values below half that share are never reported, and the estimation error is at most a quarter
    of it. Both bounds follow from the sketch size: ``m`` counters give an error below ``3.5 / m``.
    """
    max_items_tracked = F.lit(math.ceil(3.5 / (min_share / 4) * 0.75))
    k = F.lit(math.ceil(2 / min_share))
    partial_df = (
        df.where(column(value_col).isNotNull())
        .groupBy(_merge_group_id())
        .agg(
            F.call_function(
                "approx_top_k_accumulate", column(value_col), max_items_tracked
            ).alias("sketch"),
            F.count("*").alias("total"),
        )
    )
    # Without a grouping key, a task that receives no input would fail to emit its empty sketch.
    merged_df = partial_df.groupBy(F.floor(F.col("group") / _MERGE_GROUPS)).agg(
        F.call_function(
            "approx_top_k_combine", F.col("sketch"), max_items_tracked
        ).alias("sketch"),
        F.sum("total").alias("total"),
    )
    top_items = F.call_function("approx_top_k_estimate", F.col("sketch"), k)
    return (
        merged_df.select("total", F.inline(top_items))
        .where(F.col("count") >= F.col("total") * (min_share * 0.75))
        .select(F.col("item").alias(value_col), F.col("count").alias("estimate"))
    )


def approx_quantiles_by_group(
    df: DataFrame, group_by: Key, value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return each group's ``value_count`` and an observed value near each named quantile."""
    keys = key_columns(group_by)
    estimates = F.percentile_approx(
        value_col, list(quantiles.values()), _QUANTILE_ACCURACY
    )
    summary_df = df.groupBy(*keys).agg(
        F.count(value_col).alias("value_count"), estimates.alias("_all")
    )
    quantile_cols = [
        F.get("_all", index).alias(name) for index, name in enumerate(quantiles)
    ]
    return summary_df.select(*keys, "value_count", *quantile_cols)


def _merge_group_id() -> Column:
    return F.pmod(F.spark_partition_id(), _MERGE_GROUPS).alias("group")
