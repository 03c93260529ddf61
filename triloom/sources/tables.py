"""Source table readers. Each table is a ``NAME.parquet`` file or folder in the data directory."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "students": "row_no bigint, sid string, fname string, lname string, dob string, status string",
    "class_rows": (
        "row_no bigint, sid string, cno string, cname string, credits bigint, grade string"
    ),
    "instructors": "row_no bigint, tid string, name string, dept string",
    "teaches": "tid string, cno string",
    "artists": (
        "doc_id bigint, constituent_id bigint, display_name string, artist_bio string,"
        " nationality string, gender string, begin_date bigint, end_date bigint,"
        " wiki_qid string, ulan string"
    ),
    "artworks": (
        "doc_id bigint, title string, artist array<string>, constituent_ids array<bigint>,"
        " classification string, date_text string"
    ),
    "apps": (
        "id string, url string, title string, developer string, developer_link string,"
        " icon string, rating double, reviews_count bigint"
    ),
    "pricing_plans": "id string, app_id string, title string, price double",
    "app_details": (
        "app_id string, kind string, category_id string, title string, description string,"
        " pricing_plan_id string, feature string"
    ),
    "movie_nodes": (
        "node_id bigint, labels array<string>, name string, title string, released bigint"
    ),
    "movie_edges": "edge_id bigint, src bigint, dst bigint, rel_type string, roles array<string>",
    "landing_lines": (
        "line_id bigint, feed string, file_name string, line_no bigint, line string,"
        " written_at timestamp_ntz, landed_at timestamp_ntz"
    ),
    "documents": "doc_id bigint, text string",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    """Read source tables into a dict keyed by table name."""
    return {name: read_table(spark, data_dir, name) for name in names}


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a source table's existing and newly added Parquet files as a stream."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The streaming file source rejects a path to a single file but accepts a glob that matches it.
    return reader.parquet(table_path(data_dir, "{" + name + "}"))


def resolve_source(spark: SparkSession, source: DataFrame | str) -> DataFrame:
    """Resolve a source given as a DataFrame, a catalog table name or a SQL query."""
    if isinstance(source, DataFrame):
        return source
    return spark.table(source) if len(source.split()) == 1 else spark.sql(source)
