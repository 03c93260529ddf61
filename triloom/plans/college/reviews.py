"""Data quality reports for manual review before cleaning the college tables and enforcing keys."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triloom.catalog import query
from triloom.functions.logic import first_matching_case
from triloom.functions.text import person_name
from triloom.operators.keys import ForeignKey, has_null
from triloom.operators.rows import union_all
from triloom.operators.skew import lookup_join
from triloom.plans.college import model
from triloom.scratch import materialize
from triloom.sources.tables import read_table

# Functional dependencies assumed when splitting the wide class table, as (determinant, dependent).
ASSUMED_DEPENDENCIES = (
    (["cno"], "cname"),
    (["cno"], "credits"),
    (["sid", "cno"], "grade"),
)


def count_dependency_conflicts(
    df: DataFrame, dependencies: Iterable[tuple[Sequence[str], str]]
) -> DataFrame:
    """Count the violations of each functional dependency.

    ``conflicting_keys`` counts keys with multiple values, treating null as a value.
    ``outvoted_rows`` counts rows that differ from their key's most frequent value. Rows with a null
    in any key column are ignored.
    """

    def count_conflicts(key_cols: Sequence[str], dependent_col: str) -> DataFrame:
        value_counts = (
            df.where(~has_null(key_cols)).groupBy(*key_cols, dependent_col).count()
        )
        key_stats = value_counts.groupBy(*key_cols).agg(
            (F.sum("count") - F.max("count")).alias("outvoted")
        )
        return key_stats.agg(
            F.lit(", ".join(key_cols)).alias("determinant"),
            F.lit(dependent_col).alias("dependent"),
            F.count("*").alias("key_count"),
            F.count_if(F.col("outvoted") > 0).alias("conflicting_keys"),
            F.zeroifnull(F.sum("outvoted")).alias("outvoted_rows"),
        )

    return union_all(count_conflicts(*dependency) for dependency in dependencies)


@query
def class_column_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the class rows that violate the functional dependencies assumed by normalisation."""
    return count_dependency_conflicts(
        read_table(spark, data_dir, "class_rows"), ASSUMED_DEPENDENCIES
    )


@query
def instructor_name_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return instructor names that pass cleansing but are split incorrectly, with the reason."""
    name = F.col("name")
    parts = F.array("fname", "lname")
    problem = first_matching_case(
        {
            "empty_part": F.array_contains(parts, ""),
            "pieces_dropped": F.length(F.array_join(parts, " ")) < F.length(name),
            "padded_part": F.exists(parts, lambda part: part != F.trim(part)),
        }
    )
    return (
        read_table(spark, data_dir, "instructors")
        .withColumn("split", person_name(name))
        .select("row_no", "tid", "name", "split.*")
        .withColumn("problem", problem)
        .dropna(subset=["fname", "problem"])
    )


@query
def student_id_near_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orphan student ids in enrolments that match a student once trimmed and lowercased."""
    tables = model.read_imported_tables(spark, data_dir)
    normalised_id = F.lower(F.trim("sid")).alias("plain")
    orphans = ForeignKey("class_rows", ["sid"], "students").violations(tables)
    orphans = materialize(
        orphans.select("sid", F.col("row_count").alias("class_rows"), normalised_id)
    )
    candidate_matches = (
        tables["students"]
        .groupBy(normalised_id)
        .agg(
            F.min("sid").alias("likely_sid"),
            F.count_distinct("sid").alias("candidates"),
        )
    )
    return lookup_join(orphans, candidate_matches, "plain", spread_by="sid").drop(
        "plain"
    )
