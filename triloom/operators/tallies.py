"""Exact top-k vote totals per owner, for when there are too many (owner, name) pairs to explode."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from triloom.operators.ordering import get_top_per_group


def aggregate_partial_votes(votes_df: DataFrame, k: int) -> DataFrame:
    """Pre-aggregate votes for ``get_top_vote_totals``, pruning names that cannot reach the top k.

    Each row has an ``owner``, a ``voter`` that is unique within the owner, and an array of
    ``names``. Two parallel arrays are optional: ``votes`` (default 1) is summed across rows, and
    ``bonuses`` (default 0) counts once per owner and name. Nulls are not allowed.

    The input is range-partitioned, so a hot owner spans many tasks. (owner, name) pairs are
    counted in arrays within those tasks instead of being shuffled as individual rows.
    """

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (_aggregate_vote_batch(batch, k) for batch in batches)

    schema = (
        StructType()
        .add("owner", votes_df.schema["owner"].dataType)
        .add("name", votes_df.schema["names"].dataType.elementType)
        .add("votes", LongType())
        .add("bonus", LongType())
    )
    partitioned_df = votes_df.repartitionByRange("owner", "voter").drop("voter")
    return partitioned_df.sortWithinPartitions("owner").mapInArrow(
        aggregate_batches, schema
    )


def get_top_vote_totals(partial_votes_df: DataFrame, k: int) -> DataFrame:
    """Return each owner's top ``k`` names with ``total`` and ``position``; ties sort by name."""
    total = (F.sum("votes") + F.max("bonus")).alias("total")
    totals_df = partial_votes_df.groupBy("owner", "name").agg(total)
    return get_top_per_group(totals_df, "owner", k, F.desc("total"), "name")


def _aggregate_vote_batch(batch: pa.RecordBatch, k: int) -> pa.RecordBatch:
    """Keep the top ``k`` totals per owner, or all for the first and last, which may span batches."""
    owners = batch["owner"].dictionary_encode()
    flat_names = batch["names"].flatten()
    unique_names = flat_names.unique().sort()
    sizes = pc.list_value_length(batch["names"]).to_numpy()
    pair_ids = np.repeat(
        owners.indices.to_numpy().astype(np.int64) * len(unique_names), sizes
    )
    pair_ids += pc.index_in(flat_names, unique_names).to_numpy()

    def flatten_or_default(column_name: str, default: int) -> np.ndarray:
        if column_name in batch.column_names:
            return batch[column_name].flatten().to_numpy().astype(np.int64)
        return np.full(len(flat_names), default, np.int64)

    order = np.argsort(pair_ids)
    group_starts = np.flatnonzero(np.diff(pair_ids[order], prepend=-1))
    owner_idx, name_idx = np.divmod(pair_ids[order[group_starts]], len(unique_names))
    votes = np.add.reduceat(flatten_or_default("votes", 1)[order], group_starts)
    bonus = flatten_or_default("bonuses", 0)[order[group_starts]]

    rank_order = np.lexsort((-(votes + bonus), owner_idx))
    rank = np.arange(len(owner_idx)) - np.searchsorted(owner_idx, owner_idx)
    selected_idx = rank_order[
        (rank < k) | (owner_idx == 0) | (owner_idx == len(owners.dictionary) - 1)
    ]
    return pa.record_batch(
        {
            "owner": owners.dictionary.take(owner_idx[selected_idx]),
            "name": unique_names.take(name_idx[selected_idx]),
            "votes": votes[selected_idx],
            "bonus": bonus[selected_idx],
        }
    )
