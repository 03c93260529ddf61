"""Tests for the corpus operator CLI."""

from triloom.llm.__main__ import main
from triloom.llm.corpus import read_corpus_table


def test_query_writes_one_row_per_document(spark, small_data, tmp_path):
    main(["quality_verdicts", small_data, f"{tmp_path}/out"])
    output = spark.read.parquet(f"{tmp_path}/out")
    assert output.count() == read_corpus_table(spark, small_data).count()
