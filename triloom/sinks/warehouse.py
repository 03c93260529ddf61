"""Parquet tables with atomic multi-table commits.

Spark cannot update a Parquet table in place, and its catalog cannot swap multiple tables
atomically. Instead, each commit writes to new directories and then publishes a small manifest that
maps tables to their directories. A job that fails before publishing has no visible effect. Existing
files are never overwritten or deleted.
"""

import json
import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from typing import Any
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from triloom.files import Location
from triloom.operators.changes import CHANGE_COLUMN
from triloom.operators.rows import conform_to_schema
from triloom.scratch import generate_scratch_path
from triloom.session import run_concurrently

logger = logging.getLogger(__name__)

# Above this many directories per table, link to an earlier manifest instead of relisting them.
_FOLDERS_PER_MANIFEST = 32


class ConcurrentChangeError(RuntimeError):
    """Raised when another job has committed since this job loaded its warehouse snapshot."""


@dataclass(frozen=True)
class Append:
    """Append rows, matching columns by name and creating the table if it does not exist.

    New columns are rejected unless ``widen`` enables schema evolution.
    """

    table: str
    rows: DataFrame
    widen: bool = False


@dataclass(frozen=True)
class Replace:
    """Overwrite a table's data and schema."""

    table: str
    rows: DataFrame


@dataclass(frozen=True)
class Create:
    """Create an empty table or a shallow clone of Parquet data, leaving the source unmodified."""

    table: str
    schema: StructType
    shared_paths: Sequence[str] = ()


@dataclass(frozen=True)
class Drop:
    """Drop a table from the manifest without deleting its files."""

    table: str


@dataclass(frozen=True)
class Rename:
    """Rename a table, replacing any existing table with the target name."""

    table: str
    to: str


Write = Append | Replace
Action = Write | Create | Drop | Rename


class Warehouse:
    """A snapshot of the tables under a root directory, taken on open and updated by its commits.

    The ``_change`` column records the operation applied to each written row. It is included in the
    DataFrames returned by ``commit`` but excluded from the table schema.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        names = Location(spark, f"{self.root}/manifests").names()
        versions = [
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        ]
        self._version = max(versions, default=0)
        self._tables: dict[str, dict] = {}
        self._changes: dict[str, dict] = {}
        self.refresh()

    def refresh(self) -> None:
        """Load the latest manifest to pick up commits from other jobs."""
        while self._manifest_file(self._version + 1).exists():
            self._version += 1
        if self._version:
            manifest = json.loads(self._manifest_file(self._version).read_text())
            self._tables, self._changes = manifest["tables"], manifest["changes"]

    @classmethod
    def fresh(cls, spark: SparkSession, prefix: str) -> "Warehouse":
        """Create an empty warehouse in the session's shared directory."""
        root = generate_scratch_path(spark, prefix)
        logger.info("%s stores its tables in %s", prefix, root)
        return cls(spark, root)

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def table(self, name: str) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later commits."""
        if name not in self:
            raise KeyError(f"{self.root} has no table {name}")
        return self._read(self._tables[name])

    def tables(self, *names: str) -> dict[str, DataFrame]:
        """Return the named tables, or all tables if no names are given."""
        return {name: self.table(name) for name in names or self._tables}

    def folders(self, name: str) -> list[str]:
        """Return the table's data directories, one per write since it was last replaced."""
        return self._paths(self._tables[name]) if name in self else []

    def register_views(self) -> None:
        """Register each table's current snapshot as a temporary view for ``spark.sql``."""
        for name, df in self.tables().items():
            df.createOrReplaceTempView("`" + name.replace("`", "``") + "`")

    def has_applied(self, change: str, step: int = 0) -> bool:
        return change in self._changes and self._changes[change]["step"] >= step

    def commit(
        self, *actions: Action, change: str | None = None, step: int = 0
    ) -> dict[str, DataFrame]:
        """Apply all actions atomically and return the rows written to each table.

        ``change`` is an idempotency key: a repeated commit is a no-op that returns the previously
        written rows. Streaming jobs pass their batch ID as a monotonically increasing ``step``.
        """
        if change and self.has_applied(change, step):
            return self._read_all(self._changes[change]["written"])
        if len({action.table for action in actions}) < len(actions):
            raise ValueError("a commit takes one action for each table")
        writes = [action for action in actions if isinstance(action, Write)]
        entries = run_concurrently(
            self.spark, [partial(self._write, write) for write in writes]
        )
        written = {write.table: entry for write, entry in zip(writes, entries)}
        change_record = {change: {"step": step, "written": written}} if change else {}
        self._publish(
            self._tables_after(actions, written), {**self._changes, **change_record}
        )
        return self._read_all(written)

    def report(self, name: str, metrics: dict[str, Any]) -> dict[str, Any]:
        """Log a job's metrics, save them as JSON under ``reports/``, and return them."""
        logger.info("%s: %s", name, metrics)
        report_path = (
            f"{self.root}/reports/{name}-{datetime.now(UTC):%Y_%m_%d_%H_%M_%S_%f}.json"
        )
        Location(self.spark, report_path).write_text(json.dumps(metrics, indent=2))
        return metrics

    def _write(self, write: Write) -> dict:
        df = write.rows
        if isinstance(write, Append) and write.table in self:
            schema = StructType.fromJson(self._tables[write.table]["schema"])
            new_fields = [
                field
                for field in df.schema
                if field.name not in schema.names
                and (write.widen or field.name == CHANGE_COLUMN)
            ]
            df = conform_to_schema(df, StructType([*schema, *new_fields]))
        folder = f"tables/{quote(write.table, safe=''):.100}-{uuid.uuid4().hex}"
        df.write.parquet(f"{self.root}/{folder}")
        return {
            "schema": df.schema.toNullable().jsonValue(),
            "folders": [folder],
            "shared": [],
        }

    def _tables_after(
        self, actions: tuple[Action, ...], written: dict[str, dict]
    ) -> dict:
        tables = dict(self._tables)
        for action in actions:
            match action:
                case Drop(table):
                    del tables[table]
                case Rename(table, new_name):
                    tables[new_name] = tables.pop(table)
                case Create(table) if table in tables:
                    raise ValueError(f"{self.root} already has a table {table}")
                case Create(table, schema, paths):
                    tables[table] = {
                        "schema": schema.jsonValue(),
                        "folders": [],
                        "shared": paths,
                    }
                case Append(table) if table in tables:
                    old_entry = tables[table]
                    new_entry = _strip_field_metadata(written[table])
                    if len(old_entry["folders"]) >= _FOLDERS_PER_MANIFEST:
                        old_entry = {
                            "folders": [],
                            "shared": [],
                            "earlier": [self._version, table],
                        }
                    folders = old_entry["folders"] + new_entry["folders"]
                    tables[table] = {
                        **old_entry,
                        "schema": new_entry["schema"],
                        "folders": folders,
                    }
                case Append(table) | Replace(table):
                    tables[table] = _strip_field_metadata(written[table])
        return tables

    def _publish(self, tables: dict, changes: dict) -> None:
        temp_manifest = Location(
            self.spark, f"{self.root}/manifests/{uuid.uuid4().hex}.draft"
        )
        temp_manifest.write_text(json.dumps({"tables": tables, "changes": changes}))
        if not temp_manifest.rename_if_free(self._manifest_file(self._version + 1)):
            raise ConcurrentChangeError(f"{self.root} has changed; run the job again")
        self._version += 1
        self._tables, self._changes = tables, changes

    def _manifest_file(self, version: int) -> Location:
        return Location(self.spark, f"{self.root}/manifests/{version:012d}.json")

    def _paths(self, entry: dict) -> list[str]:
        entries = [entry]
        while "earlier" in entries[-1]:
            version, table = entries[-1]["earlier"]
            entries.append(
                json.loads(self._manifest_file(version).read_text())["tables"][table]
            )
        folders = (
            folder
            for table_entry in reversed(entries)
            for folder in table_entry["folders"]
        )
        return [
            *entries[-1]["shared"],
            *(f"{self.root}/{folder}" for folder in folders),
        ]

    def _read(self, entry: dict) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(entry["schema"]))
        return reader.parquet(*self._paths(entry))

    def _read_all(self, entries: dict[str, dict]) -> dict[str, DataFrame]:
        return {table: self._read(entry) for table, entry in entries.items()}


def _strip_field_metadata(entry: dict) -> dict:
    fields = [
        field for field in entry["schema"]["fields"] if field["name"] != CHANGE_COLUMN
    ]
    return {**entry, "schema": {**entry["schema"], "fields": fields}}
