"""Keyed documents with child collections."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triloom.documents.conditions import MATCH_ALL, Condition
from triloom.documents.search import find
from triloom.operators.keyed import anti_join_grouped
from triloom.operators.rows import union_all
from triloom.operators.skew import Key, key_columns, lookup_join
from triloom.sinks.warehouse import Replace, Warehouse


def nest_children(
    parent_df: DataFrame, child_df: DataFrame, key: Key, array_col: str
) -> DataFrame:
    """Nest child rows under each parent as an array of structs, sorted by their fields in order."""
    keys = key_columns(key)
    child = F.struct(*(field for field in child_df.columns if field not in keys))
    arrays_df = child_df.groupBy(*keys).agg(
        F.sort_array(F.collect_list(child)).alias(array_col)
    )
    return attach_array(parent_df, arrays_df, keys)


def attach_array(parent_df: DataFrame, arrays_df: DataFrame, key: Key) -> DataFrame:
    """Left join an array column onto each parent, defaulting to an empty array.

    ``arrays_df`` must have one row per key, with the array as its last column.
    """
    array_col = arrays_df.columns[-1]
    joined_df = parent_df.join(arrays_df, key_columns(key), "left")
    return joined_df.withColumn(array_col, F.coalesce(array_col, F.array()))


@dataclass(frozen=True)
class Collection:
    """Documents with a unique ``key``, and named child collections that use it as a foreign key.

    Children are stored in separate tables, so a parent can have any number of them and filters
    are pushed down to the scan. They are only collected into arrays when ``nested`` is called.
    """

    name: str
    key: str
    documents: DataFrame
    children: Mapping[str, DataFrame]

    @classmethod
    def open(
        cls, warehouse: Warehouse, name: str, key: str, *child_names: str
    ) -> "Collection":
        """Read an existing collection from the warehouse."""
        child_tables = {
            child: warehouse.table(f"{name}_{child}") for child in child_names
        }
        return cls(name, key, warehouse.table(f"{name}_documents"), child_tables)

    def store(self, warehouse: Warehouse) -> "Collection":
        """Overwrite the collection in the warehouse and return the stored version.

        Files are sorted by key so that a point lookup of one parent can skip most Parquet pages.
        """
        tables = {"documents": self.documents, **self.children}
        warehouse.commit(
            *(
                Replace(f"{self.name}_{suffix}", df.sortWithinPartitions(self.key))
                for suffix, df in tables.items()
            )
        )
        return self.open(warehouse, self.name, self.key, *self.children)

    def nested(self) -> DataFrame:
        """Return one row per document, with each child collection as an array column."""
        nested_df = self.documents
        for child_name, child_df in self.children.items():
            nested_df = nest_children(nested_df, child_df, self.key, child_name)
        return nested_df

    def children_of(self, parent_id: Any, child_name: str) -> DataFrame:
        """Return the rows of a child collection that belong to ``parent_id``."""
        return (
            self.children[child_name].where(F.col(self.key) == parent_id).drop(self.key)
        )

    def walk(self, child_name: str) -> DataFrame:
        """Left join documents to a child collection. Childless documents get null child fields."""
        child_df = self.children[child_name]
        childless_df = anti_join_grouped(self.documents, child_df, self.key)
        joined_df = lookup_join(
            child_df, self.documents, self.key, spread_by=child_df.columns
        )
        return union_all([childless_df, joined_df])


def search_children(
    collections: Iterable[Collection], child_name: str, condition: Condition = MATCH_ALL
) -> DataFrame:
    """Search all child collections named ``child_name``, regardless of parent or schema."""
    child_df = union_all(
        collection.children[child_name]
        .withColumnRenamed(collection.key, "parent_id")
        .select(F.lit(collection.name).alias("parent_collection"), "*")
        for collection in collections
        if child_name in collection.children
    )
    return find(child_df, condition)
