"""Normalise the college tables, and check and enforce their key constraints."""

from contextlib import ExitStack

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triloom.catalog import query
from triloom.operators.changes import delete_where
from triloom.operators.keys import (
    ForeignKey,
    PrimaryKey,
    Tables,
    find_orphans,
    has_null,
)
from triloom.operators.rows import build_count_table, union_all
from triloom.operators.screening import to_quarantine_rows, validate_rows
from triloom.operators.skew import HotKeys, lookup_join
from triloom.plans.college import model
from triloom.plans.copies import create_seeded_warehouse
from triloom.plans.key_checks import audit_keys
from triloom.scratch import cached, materialize
from triloom.sinks.warehouse import Append, Drop, Replace, Warehouse
from triloom.sources.tables import read_table

IMPORTED_PRIMARY_KEYS = (
    PrimaryKey("students", ["sid"]),
    PrimaryKey("instructors", ["tid"]),
    PrimaryKey("class_rows", ["sid", "cno"]),
    PrimaryKey("teaches", ["tid", "cno"]),
)
IMPORTED_FOREIGN_KEYS = (
    ForeignKey("class_rows", ["sid"], "students"),
    ForeignKey("teaches", ["tid"], "instructors"),
    ForeignKey("teaches", ["cno"], "class_rows"),
)
OUTDATED_VARIANT = {"cno": "GEN101", "cname": "Ways of Reckoning (Old)"}


def is_variant(cno: str, cname: str) -> Column:
    return (F.col("cno") == cno) & (F.col("cname") == cname)


def remodel(warehouse: Warehouse, is_outdated: Column) -> DataFrame:
    """Split the wide table, delete class variants matching ``is_outdated``, and check all keys.

    Every step is idempotent, so a rerun can complete an interrupted run or delete a variant found
    by reviewing an earlier one. Returns row and key violation counts per table.
    """
    split_wide_table(warehouse)
    delete_variants(warehouse, is_outdated)
    return build_count_table("table_name", check_keys(warehouse))


def split_wide_table(warehouse: Warehouse) -> None:
    """Split the stored ``class_rows`` into ``classes`` and ``takes`` in a single commit.

    Rows imported after the initial split are added to both tables on the next call.
    """
    was_split = warehouse.has_applied("remodel-split")
    if was_split and "class_rows" not in warehouse:
        return
    tables = model.drop_header_rows(warehouse.tables(*model.PERSON_COLUMNS))
    class_rows = tables.pop("class_rows")
    existing_classes = [warehouse.table("classes")] if was_split else []
    warehouse.commit(
        Replace(
            "classes",
            union_all(
                [*existing_classes, class_rows.select("cno", "cname", "credits")]
            ).distinct(),
        ),
        (Append if was_split else Replace)(
            "takes", class_rows.select("sid", "cno", "grade")
        ),
        Drop("class_rows"),
        *(Replace(name, df) for name, df in tables.items()),
        change=None if was_split else "remodel-split",
    )


def delete_variants(warehouse: Warehouse, is_outdated: Column) -> None:
    """Delete the matching rows from the stored ``classes``."""
    warehouse.commit(
        Replace("classes", delete_where(warehouse.table("classes"), is_outdated))
    )


def check_keys(warehouse: Warehouse) -> dict[str, dict[str, DataFrame | int]]:
    """Store the normalised tables' key violations; return metrics for ``build_count_table``."""
    tables = warehouse.tables(*(key.table for key in model.NORMALISED_PRIMARY_KEYS))
    audit = audit_keys(tables, model.NORMALISED_KEYS, warehouse, keep_rows=True)
    metrics = {name: {"row_count": df} for name, df in tables.items()}
    keys_by_metric = {
        "bad_key_rows": model.NORMALISED_PRIMARY_KEYS,
        "unknown_person_rows": model.PERSON_FOREIGN_KEYS,
        "unknown_class_rows": model.CLASS_FOREIGN_KEYS,
    }
    for metric, keys in keys_by_metric.items():
        for key in keys:
            metrics[key.table][metric] = audit.bad_rows[key.name]
    return metrics


def repair_keys(
    imported_tables: Tables, warehouse: Warehouse, hot: HotKeys | None = None
) -> dict[str, DataFrame]:
    """Write five normalised tables, verify that they satisfy all key constraints, and return them.

    Rows are deduplicated by key, keeping the most recently loaded. Orphans and rows with a null key
    are quarantined. Pass the result of ``find_hot_link_keys`` as ``hot`` to share hot key detection
    with later joins.
    """
    source_tables = model.drop_header_rows(imported_tables)
    hot = hot or find_hot_link_keys(imported_tables)
    candidates = _get_candidate_rows(source_tables)
    # Scan the wide table once to find the null keys of both tables derived from it.
    incomplete_df = materialize(
        source_tables["class_rows"].where(has_null(["sid", "cno"]))
    )
    null_check_inputs = _get_candidate_rows(
        {**source_tables, "class_rows": incomplete_df}
    )
    tables, rejected_dfs = {}, []
    for key in model.NORMALISED_PRIMARY_KEYS:
        has_key = ~has_null(key.columns)
        valid_df = candidates[key.table].where(has_key)
        null_key_df = validate_rows(
            null_check_inputs[key.table], has_key, "null_key"
        ).rejected
        has_load_order = "row_no" in valid_df.columns
        tables[key.table] = (
            model.get_latest_rows(valid_df, *key.columns)
            if has_load_order
            else valid_df.distinct()
        )
        rejected_dfs.append(to_quarantine_rows(key.table, null_key_df))
    # Classes are both an output and a parent table; materialize them to avoid a second scan.
    tables["classes"] = materialize(tables["classes"])
    parents = {**candidates, "classes": tables["classes"]}

    with ExitStack() as stack:
        for name, foreign_keys in model.PARENT_CHECKS.items():
            links = stack.enter_context(
                cached(find_orphans(tables[name], parents, foreign_keys, hot=hot))
            )
            tables[name] = links.where(F.col("reason").isNull()).drop("reason")
            rejected_dfs.append(to_quarantine_rows(name, links.dropna(subset="reason")))
        replacements = [Replace(name, df) for name, df in tables.items()]
        warehouse.commit(
            *replacements, Replace("key_repair_rejects", union_all(rejected_dfs))
        )
    written_tables = warehouse.tables(*tables)
    if any(
        audit_keys(written_tables, model.NORMALISED_KEYS, warehouse).bad_rows.values()
    ):
        raise RuntimeError(
            f"keys are still broken; see the reports in {warehouse.root}"
        )
    return written_tables


def find_hot_link_keys(imported_tables: Tables) -> HotKeys:
    """Detect hot person and class keys with a single scan of each link table."""
    ids = union_all(
        imported_tables[name].select(
            F.explode(F.array(model.PERSON_COLUMNS[name], "cno")).alias("id")
        )
        for name in ("class_rows", "teaches")
    )
    return HotKeys.of(ids.dropna(), "id")


def _get_candidate_rows(source_tables: Tables) -> dict[str, DataFrame]:
    """Return the source rows for each normalised table."""
    class_rows = source_tables["class_rows"]
    return {
        "students": source_tables["students"],
        "instructors": source_tables["instructors"],
        "classes": class_rows.select("row_no", "cno", "cname", "credits"),
        "takes": class_rows.select("row_no", "sid", "cno", "grade"),
        "teaches": source_tables["teaches"],
    }


@query
def college_remodel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise a copy of the college database, and count the remaining key violations."""
    warehouse = create_seeded_warehouse(
        spark, data_dir, "college_remodel", *model.PERSON_COLUMNS
    )
    return remodel(warehouse, is_variant(**OUTDATED_VARIANT))


@query
def college_key_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enrolments and teaching assignments left after enforcing all key constraints."""
    warehouse = Warehouse.fresh(spark, "college_key_repair")
    imported_tables = model.read_imported_tables(spark, data_dir)
    hot_keys = find_hot_link_keys(imported_tables)
    tables = repair_keys(imported_tables, warehouse, hot_keys)
    links = union_all(
        tables[name]
        .withColumnRenamed(person_col, "person_id")
        .withColumn("link_table", F.lit(name))
        for name, person_col in (("takes", "sid"), ("teaches", "tid"))
    )
    enriched_df = lookup_join(
        links, tables["classes"], "cno", spread_by="person_id", hot=hot_keys
    )
    return enriched_df.select(
        "link_table", "person_id", "cno", "cname", "credits", "grade"
    )


@query
def college_primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null and duplicate primary key values in the college tables."""
    warehouse = Warehouse.fresh(spark, "college_primary_key_violations")
    tables = model.read_imported_tables(spark, data_dir)
    return audit_keys(tables, IMPORTED_PRIMARY_KEYS, warehouse).values.select(
        "table_name",
        F.get("key_values", 0).alias("person_id"),
        F.get("key_values", 1).alias("cno"),
        "row_count",
        "reason",
    )


@query
def college_foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the referenced student, instructor and class ids that have no parent row."""
    warehouse = Warehouse.fresh(spark, "college_foreign_key_violations")
    tables = model.read_imported_tables(spark, data_dir)
    return audit_keys(tables, IMPORTED_FOREIGN_KEYS, warehouse).missing_parents()


@query
def class_variant_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each class's conflicting (name, credits) variants for manual review."""
    variants = materialize(
        read_table(spark, data_dir, "class_rows")
        .where(F.col("cno").isNotNull())
        .groupBy("cno", "cname", "credits")
        .agg(F.count("*").alias("row_count"), F.max("row_no").alias("last_row_no"))
    )
    variant_counts = variants.groupBy("cno").agg(F.count("*").alias("variants"))
    conflicts = variant_counts.where(F.col("variants") > 1)
    return lookup_join(variants, conflicts, "cno", spread_by="last_row_no")
