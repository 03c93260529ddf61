"""Tokenization, word grouping and word count jobs.

Each job takes a DataFrame with a ``text`` column, or a list of strings, and writes its result to a
new directory as JSON Lines.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triloom.catalog import query
from triloom.functions.json import to_json_record
from triloom.functions.text import words
from triloom.operators.sizing import repartition_small_scan
from triloom.operators.sketches import find_frequent_values
from triloom.scratch import materialize, generate_scratch_path
from triloom.sinks.text import write_lines
from triloom.sources.literals import to_single_column_table
from triloom.sources.tables import read_table

Texts = DataFrame | Iterable[str]

FREQUENT_WORD_THRESHOLD = 0.001


def explode_words(texts_df: DataFrame) -> DataFrame:
    """Explode ``text`` into one ``word`` row per occurrence."""
    return texts_df.select(F.explode(words(F.col("text"))).alias("word"))


def aggregate_word_counts(texts_df: DataFrame) -> DataFrame:
    """Count the ``occurrences`` of each ``word`` in a batch or streaming DataFrame."""
    return (
        explode_words(texts_df).groupBy("word").agg(F.count("*").alias("occurrences"))
    )


def count_words(spark: SparkSession, texts: Texts, output_dir: str) -> DataFrame:
    """Write and return the number of occurrences of each word."""
    counts_df = materialize(
        aggregate_word_counts(to_single_column_table(spark, texts, "text string"))
    )
    write_lines(counts_df, to_json_record("*"), output_dir)
    return counts_df


def group_words(spark: SparkSession, texts: Texts, output_dir: str) -> DataFrame:
    """Write and return each word with a ``ones`` array containing a 1 per occurrence.

    The values are identical, so only counts are shuffled and the arrays are built afterwards.
    """
    counts_df = materialize(
        aggregate_word_counts(to_single_column_table(spark, texts, "text string"))
    )
    ones = F.array_repeat(F.lit(1), F.col("occurrences").cast("int"))
    groups_df = counts_df.select("word", ones.alias("ones"))
    write_lines(groups_df, to_json_record("*"), output_dir)
    return groups_df


def tokenize(spark: SparkSession, texts: Texts, output_dir: str) -> DataFrame:
    """Write each text's token array and return the rows with ``text`` replaced by ``words``."""
    texts_df = to_single_column_table(spark, texts, "text string")
    tokenized_df = texts_df.withColumn("words", words(F.col("text"))).drop("text")
    write_lines(tokenized_df, F.to_json("words"), output_dir)
    return tokenized_df


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_table(spark, data_dir, "documents"), "doc_id")


@query
def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count word occurrences across the documents and write the results as text."""
    return count_words(
        spark, _documents(spark, data_dir), generate_scratch_path(spark, "word_count")
    )


@query
def word_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents' words, with a 1 per occurrence, and write the results as text."""
    return group_words(
        spark, _documents(spark, data_dir), generate_scratch_path(spark, "word_groups")
    )


@query
def tokenize_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each document and write one ordered array of words per line."""
    return tokenize(
        spark,
        _documents(spark, data_dir),
        generate_scratch_path(spark, "tokenize_texts"),
    )


@query
def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate counts of the words with a frequency of at least 0.1% in the documents."""
    return find_frequent_values(
        explode_words(_documents(spark, data_dir)), "word", FREQUENT_WORD_THRESHOLD
    )
