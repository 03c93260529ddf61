"""Running a caller's own Python over rows and groups.

Records are plain dicts, with ``None`` for null. They travel in Arrow batches.
"""

import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain, groupby, islice
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StructField, StructType

from triloom.operators.skew import Key, key_columns

Record = dict[str, Any]
Schema = StructType | str

_BATCH_ROWS = 10_000
_STATE_COLUMN = "_state"


def map_rows(
    rows: DataFrame, logic: Callable[[Record], Record], schema: Schema
) -> DataFrame:
    """Turn each row into exactly one row of ``schema``."""
    return _map_partitions(rows, lambda records: map(logic, records), schema)


def flat_map_rows(
    rows: DataFrame, logic: Callable[[Record], Iterable[Record] | None], schema: Schema
) -> DataFrame:
    """Turn each row into any number of rows of ``schema``. Returning nothing drops the row."""

    def flat_map(records: Iterator[Record]) -> Iterator[Record]:
        for record in records:
            yield from logic(record) or ()

    return _map_partitions(rows, flat_map, schema)


@dataclass(frozen=True)
class GroupAggregator:
    """Logic over a key and all its records, in a form that lets several tasks share one group.

    ``summarise(records)`` gives the state of a non-empty stretch of consecutive records.
    ``merge(earlier, later)`` joins the states of neighbouring stretches and is associative.
    ``finish(key, state)`` gives the group's output rows.
    """

    summarise: Callable[[Iterator[Record]], Any]
    merge: Callable[[Any, Any], Any]
    finish: Callable[[Record, Any], Iterable[Record] | None]


def reduce_groups(
    rows: DataFrame, key: Key, order: Key, logic: GroupAggregator, schema: Schema
) -> DataFrame:
    """Apply ``logic`` to each group's records in ``order``, however large a group is.

    The table is cut into even ranges of key and order, so a hot group spans many tasks. Only the
    states of its stretches meet in one.
    """
    keys = key_columns(key)
    place = [*keys, *key_columns(order)]

    def summarise(records: Iterator[Record]) -> Iterator[Record]:
        for _, stretch in _group_consecutive_records(records, keys):
            first = next(stretch)
            state = logic.summarise(chain([first], stretch))
            yield {
                **{name: first[name] for name in place},
                _STATE_COLUMN: pickle.dumps(state),
            }

    def finish(group: Record, stretches: Iterator[Record]) -> Iterable[Record] | None:
        states = (pickle.loads(stretch[_STATE_COLUMN]) for stretch in stretches)
        return logic.finish(group, reduce(logic.merge, states))

    ranges = rows.repartitionByRange(*place).sortWithinPartitions(*place)
    layout = StructType(
        [*rows.select(*place).schema, StructField(_STATE_COLUMN, BinaryType())]
    )
    return map_groups(
        _map_partitions(ranges, summarise, layout), keys, order, finish, schema
    )


def map_groups(
    rows: DataFrame,
    key: Key,
    order: Key,
    logic: Callable[[Record, Iterator[Record]], Iterable[Record] | None],
    schema: Schema,
) -> DataFrame:
    """Call ``logic(key, records)`` once for each group, with its records in ``order``.

    The records are streamed, so a group need not fit in memory, but one task reads all of them.
    Where a group can be very large, use ``reduce_groups``.
    """
    keys = key_columns(key)

    def each_group(records: Iterator[Record]) -> Iterator[Record]:
        for group, members in _group_consecutive_records(records, keys):
            yield from logic(group, members) or ()

    grouped = rows.repartition(*keys).sortWithinPartitions(*keys, *key_columns(order))
    return _map_partitions(grouped, each_group, schema)


def _group_consecutive_records(
    records: Iterator[Record], keys: list[str]
) -> Iterator[tuple[Record, Iterator[Record]]]:
    return groupby(records, lambda record: {name: record[name] for name in keys})


def _iter_records(batch: pa.RecordBatch) -> Iterator[Record]:
    names = batch.column_names
    return (
        dict(zip(names, row)) for row in zip(*map(_to_python_values, batch.columns))
    )


def _to_python_values(values: pa.Array) -> list:
    """Going through NumPy is several times faster, where it keeps every value as it is."""
    whole_integers = pa.types.is_integer(values.type) and not values.null_count
    if whole_integers or pa.types.is_string(values.type):
        return values.to_numpy(zero_copy_only=False).tolist()
    return values.to_pylist()


def _map_partitions(
    rows: DataFrame,
    logic: Callable[[Iterator[Record]], Iterator[Record]],
    schema: Schema,
) -> DataFrame:
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(struct)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = logic(chain.from_iterable(map(_iter_records, batches)))
        while chunk := list(islice(results, _BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return rows.mapInArrow(run, struct)
