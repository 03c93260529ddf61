"""Cleansing jobs for instructor names, birth dates and the denormalised class table.

Each job takes a DataFrame, a table name or a SQL query. It appends the clean and rejected rows
in a single commit, and logs its output as text in a folder named after the run timestamp.
"""

from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triloom.catalog import query
from triloom.functions.dates import repaired_date
from triloom.functions.text import person_name
from triloom.operators.keyed import get_latest_per_key
from triloom.operators.rows import with_column_no_pushdown, union_all
from triloom.operators.screening import (
    ValidationResult,
    to_quarantine_rows,
    validate_rows,
)
from triloom.operators.sizing import is_file_scan
from triloom.scratch import materialize
from triloom.session import run_concurrently
from triloom.sinks.loading import REJECTED_ROWS
from triloom.sinks.text import build_run_folder_path, write_log
from triloom.sinks.warehouse import Append, Warehouse
from triloom.sources.tables import read_table, resolve_source

TRIAL_ROWS = 50

INSTRUCTOR_COLUMNS = ("tid", "fname", "lname", "dept")
STUDENT_COLUMNS = ("sid", "fname", "lname", "dob", "status")
TAKES_COLUMNS = ("sid", "cno", "grade")


def split_names(instructors: DataFrame, *, trim: bool = False) -> ValidationResult:
    """Replace ``name`` with ``fname`` and ``lname``; reject names that cannot be split."""
    name = person_name(F.col("name"), trim=trim)
    accepted, rejected = validate_rows(
        instructors, name.isNotNull(), "unsplittable_name"
    )
    parsed = accepted.withColumns(
        {"fname": name["fname"], "lname": name["lname"]}
    ).drop("name")
    return ValidationResult(parsed, rejected)


def parse_birth_dates(students: DataFrame) -> ValidationResult:
    """Parse the ``dob`` string as a date; reject rows where it cannot be parsed."""
    parsed = with_column_no_pushdown(students, "_date", repaired_date(F.col("dob")))
    accepted, rejected = validate_rows(
        parsed, F.col("_date").isNotNull(), "unusable_dob"
    )
    repaired = accepted.withColumn("dob", F.col("_date"))
    return ValidationResult(repaired.drop("_date"), rejected.drop("_date"))


class ClassSplitResult(NamedTuple):
    """Output of ``split_classes``. ``variants`` holds row counts by class, name and credits."""

    takes: DataFrame
    variants: DataFrame
    rejected: DataFrame


def split_classes(class_rows: DataFrame) -> ClassSplitResult:
    """Split class rows into enrolments and class attributes; reject rows with null credits."""
    accepted, rejected = validate_rows(
        class_rows, F.col("credits").isNotNull(), "missing_credits"
    )
    takes = accepted.where(F.col("sid").isNotNull()).drop("cname", "credits")
    variants = accepted.groupBy("cno", "cname", "credits").agg(
        F.count("*").alias("row_count")
    )
    return ClassSplitResult(takes, variants, rejected)


def get_most_common_variants(variants: DataFrame) -> DataFrame:
    """Return the most frequent combination of name and credits for each class."""
    return get_latest_per_key(variants, "cno", ["row_count", "cname", "credits"]).drop(
        "row_count"
    )


def clean_instructors(
    source: DataFrame | str,
    warehouse: Warehouse,
    *,
    trial: bool = False,
    run_id: str | None = None,
) -> DataFrame:
    """Append instructors with split names to the ``instructor`` table, and return them."""
    accepted, rejected = split_names(_prepare_input(source, warehouse, trial))
    clean = {"instructor": accepted.select(*INSTRUCTOR_COLUMNS)}
    _write_outputs("instructor", clean, rejected, clean, warehouse, run_id)
    return accepted


def clean_students(
    source: DataFrame | str,
    warehouse: Warehouse,
    *,
    trial: bool = False,
    run_id: str | None = None,
) -> DataFrame:
    """Append students with parsed birth dates to the ``student`` table, and return them."""
    accepted, rejected = parse_birth_dates(_prepare_input(source, warehouse, trial))
    clean = {"student": accepted.select(*STUDENT_COLUMNS)}
    _write_outputs("student", clean, rejected, clean, warehouse, run_id)
    return accepted


def clean_classes(
    source: DataFrame | str,
    warehouse: Warehouse,
    *,
    trial: bool = False,
    run_id: str | None = None,
) -> dict[str, DataFrame]:
    """Normalise the class rows, append them to ``takes`` and ``classes``, and return both outputs.

    The ``class_groups`` log has one line per variant with its row count, because a single line
    listing all rows of a popular class would be unbounded in size.
    """
    takes, variants, rejected = split_classes(_prepare_input(source, warehouse, trial))
    variants = materialize(variants)
    clean = {
        "takes": takes.select(*TAKES_COLUMNS),
        "classes": get_most_common_variants(variants),
    }
    logs = {
        "takes": clean["takes"],
        "class_groups": variants,
        "unique_classes": clean["classes"],
    }
    _write_outputs("class", clean, rejected, logs, warehouse, run_id)
    return {**clean, "takes": takes}


def _prepare_input(
    source: DataFrame | str, warehouse: Warehouse, trial: bool
) -> DataFrame:
    """Resolve the source, materializing all but plain file scans so outputs share the same rows."""
    df = resolve_source(warehouse.spark, source)
    df = df.limit(TRIAL_ROWS) if trial else df
    return df if is_file_scan(df) else materialize(df)


def _write_outputs(
    job_name: str,
    clean_tables: Mapping[str, DataFrame],
    rejected: DataFrame,
    logs: Mapping[str, DataFrame],
    warehouse: Warehouse,
    run_id: str | None,
) -> None:
    """Commit the rows and write the logs. Idempotent for a given ``run_id``, so safe to retry."""
    change_id = run_id and f"clean-{job_name}-{run_id}"
    if change_id and warehouse.has_applied(change_id):
        return
    writes = [Append(table, df) for table, df in clean_tables.items()]
    writes.append(Append(REJECTED_ROWS, to_quarantine_rows(job_name, rejected)))
    log_dir = build_run_folder_path(f"{warehouse.root}/logs")
    jobs = [
        partial(write_log, df, f"{log_dir}/{log_name}") for log_name, df in logs.items()
    ]
    run_concurrently(
        warehouse.spark, [partial(warehouse.commit, *writes, change=change_id), *jobs]
    )


@query
def clean_instructor_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split free-form instructor names into first and last names, and write the clean table."""
    warehouse = Warehouse.fresh(spark, "clean_instructor_names")
    accepted = clean_instructors(read_table(spark, data_dir, "instructors"), warehouse)
    return accepted.select("row_no", *INSTRUCTOR_COLUMNS)


@query
def clean_student_birth_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the students whose free-text birth date could be converted to a date."""
    warehouse = Warehouse.fresh(spark, "clean_student_birth_dates")
    return clean_students(read_table(spark, data_dir, "students"), warehouse)


@query
def split_class_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the wide class table as enrolments and classes; ``target`` names each row's table."""
    warehouse = Warehouse.fresh(spark, "split_class_table")
    tables = clean_classes(read_table(spark, data_dir, "class_rows"), warehouse)
    return union_all(
        df.select(F.lit(name).alias("target"), "*") for name, df in tables.items()
    )
