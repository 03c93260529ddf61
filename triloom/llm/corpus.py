"""Corpus table readers, sampling helpers and column expressions shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triloom.functions.logic import column
from triloom.operators.ordering import get_top_per_group
from triloom.operators.rows import collect_bounded
from triloom.sources.tables import table_path

MAX_STRATA = 1_000
_SAMPLING_BUCKETS = 2**40


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``benchmark`` table with all its columns."""
    return spark.read.parquet(table_path(data_dir, name))


def sanitize_text(col_name: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column(col_name), F.lit("")))


def text_key(col_name: str = "text") -> Column:
    """Build a 128-bit join and grouping key from the text's SHA-256, treating null as empty."""
    digest = F.sha2(F.coalesce(column(col_name), F.lit("")), 256)
    return F.unhex(F.substring(digest, 1, 32)).alias("text_key")


def row_as_struct(df: DataFrame) -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return F.struct(*map(column, df.columns)).alias("row")


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set, or null if ``doc_id`` is null."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def count_by_stratum(documents: DataFrame, stratum: Column) -> dict[str, int]:
    """Count the documents in each non-null stratum, allowing at most ``MAX_STRATA`` strata."""
    counts = documents.where(stratum.isNotNull()).groupBy(stratum).count()
    return dict(sorted(collect_bounded(counts, MAX_STRATA, "classes to learn")))


def sample_training_texts(
    documents: DataFrame,
    stratum: Column,
    stratum_counts: dict[str, int],
    max_texts: int,
) -> DataFrame:
    """Sample up to ``max_texts`` distinct non-empty texts per ``stratum``, by lowest hash.

    For strata with more rows than that in ``stratum_counts``, a first pass over the hashes alone
    finds the cutoff, so duplicates do not bias the sample and only sampled texts are shuffled.
    The result is independent of ids and partitioning.
    """
    bucket = F.pmod(F.xxhash64("text"), F.lit(_SAMPLING_BUCKETS))
    texts = documents.select(stratum.alias("stratum"), sanitize_text().alias("text"))
    texts = texts.where(F.col("text") != "")
    large_strata = [name for name, count in stratum_counts.items() if count > max_texts]
    buckets = (
        texts.where(F.col("stratum").isin(large_strata))
        .select("stratum", bucket.alias("lot"))
        .distinct()
    )
    max_buckets = (
        get_top_per_group(buckets, "stratum", max_texts, "lot")
        .groupBy("stratum")
        .agg(F.max("lot"))
    )
    cutoffs = dict.fromkeys(stratum_counts, _SAMPLING_BUCKETS) | dict(
        collect_bounded(max_buckets, MAX_STRATA, "classes to learn")
    )
    entries = (F.lit(x) for entry in cutoffs.items() for x in entry)
    cutoff = F.create_map(*entries).cast("map<string, bigint>")[F.col("stratum")]
    sampled = texts.where(bucket <= cutoff).distinct()
    return get_top_per_group(sampled, "stratum", max_texts, bucket, "text").drop(
        "position"
    )
