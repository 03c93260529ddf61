"""Reports on the college tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triloom.catalog import query
from triloom.functions.json import to_json_record
from triloom.operators.keys import Tables
from triloom.operators.ordering import add_global_rank
from triloom.operators.overlap import find_top_cooccurrences, compute_union_sizes
from triloom.plans.college import model
from triloom.scratch import materialize, generate_scratch_path
from triloom.sinks.text import build_run_folder_path, write_lines
from triloom.sources.literals import create_literal_table
from triloom.sources.tables import read_table

# Grade points for each letter grade.
GRADE_POINTS = {
    "A": 4.0,
    "A-": 3.7,
    "B+": 3.3,
    "B": 3.0,
    "B-": 2.7,
    "C+": 2.3,
    "C": 2.0,
    "C-": 1.7,
    "D": 1.0,
    "F": 0.0,
}


def build_transcripts(tables: Tables, grade_points: Mapping[str, float]) -> DataFrame:
    """Compute each student's ``classes``, ``graded_credits`` and credit-weighted ``gpa``.

    A retake replaces the earlier attempt. Classes with an unmapped grade or without positive
    credits count towards ``classes`` but not the GPA. The credit total is null on 64-bit overflow.
    """
    class_rows = tables["class_rows"].drop("cname")
    spark = class_rows.sparkSession
    grade_lookup = create_literal_table(
        spark, grade_points.items(), "grade string, points double"
    )
    credits = F.when(
        F.col("points").isNotNull() & (F.col("credits") > 0), F.col("credits")
    )
    totals = (
        model.get_latest_rows(class_rows, "sid", "cno")
        .join(F.broadcast(grade_lookup), "grade", "left")
        .groupBy("sid")
        .agg(
            F.count("*").alias("classes"),
            F.try_sum(F.zeroifnull(credits)).alias("graded_credits"),
            (F.sum(F.col("points") * credits) / F.sum(credits.cast("double"))).alias(
                "gpa"
            ),
        )
    )
    students = (
        model.filter_valid_person_ids(tables["students"], "sid")
        .select("sid")
        .distinct()
    )
    graded_credits = F.when(F.isnull("classes"), 0).otherwise(F.col("graded_credits"))
    filled_cols = {"classes": F.zeroifnull("classes"), "graded_credits": graded_credits}
    return students.join(totals, "sid", "left").withColumns(filled_cols)


def compute_teaching_load(tables: Tables) -> DataFrame:
    """Count ``classes``, ``enrolments`` and ``distinct_students`` per instructor."""
    assignments = model.get_distinct_links(tables["teaches"], "tid")
    enrolments = materialize(model.get_distinct_links(tables["class_rows"], "sid"))
    student_counts = compute_union_sizes(
        assignments.toDF("owner", "set_id"), enrolments.toDF("member", "set_id")
    )
    count_cols = ["enrolments", "distinct_students"]
    return (
        model.people(tables["instructors"].drop("name"), "tid")
        .join(
            assignments.groupBy("tid").agg(F.count("*").alias("classes")), "tid", "left"
        )
        .join(student_counts.toDF("tid", *count_cols), "tid", "left")
        .fillna(0, ["classes", *count_cols])
    )


@query
def student_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each student's class count, graded credits and GPA on a four-point scale."""
    return build_transcripts(model.read_imported_tables(spark, data_dir), GRADE_POINTS)


@query
def instructor_teaching_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of classes, enrolments and distinct students per instructor."""
    return compute_teaching_load(model.read_imported_tables(spark, data_dir))


@query
def classes_taken_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five co-occurring classes for each class, ranked by shared students."""
    enrolments = model.get_distinct_links(
        read_table(spark, data_dir, "class_rows"), "sid"
    )
    cooccurrences = find_top_cooccurrences(
        materialize(enrolments.toDF("basket", "item")), 5
    )
    return cooccurrences.select("item", "position", "partner", "shared").toDF(
        "cno", "position", "other_cno", "shared_students"
    )


@query
def class_rows_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all class rows with a global rank ordered by student id, nulls first."""
    return add_global_rank(
        read_table(spark, data_dir, "class_rows"), F.asc_nulls_first("sid"), "row_no"
    )


@query
def class_records_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the class rows as JSON Lines, and return each record with its class number."""
    record = to_json_record("cno", "cname", "credits").alias("record")
    records = read_table(spark, data_dir, "class_rows").select("row_no", "cno", record)
    write_lines(
        records,
        F.col("record"),
        build_run_folder_path(generate_scratch_path(spark, "class_records_export")),
    )
    return records
