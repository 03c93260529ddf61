"""Tests that each pipeline stage correctly transforms the output of the previous stage."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run
from tests.llm.odd_texts import generate_text
from triloom.llm.queries import WORD_TOKENIZER
from triloom.llm.tokens import ID_TYPE

QUESTION = generate_text(99, 20)


@pytest.fixture
def data_dir(table, tmp_path) -> str:
    benchmark = table("item_id bigint, text string", (1, QUESTION))
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_affects_only_its_target_rows(spark, corpus, data_dir, encode):
    # Synthetic data with duplicates, benchmark contamination and an email address.
    pii_template = generate_text(6, 40) + " {} " + generate_text(7, 40)
    clean_texts = {
        1: generate_text(1, 500),
        2: generate_text(2, 20_000),
        None: generate_text(3, 50),
    }
    rows = [
        *clean_texts.items(),
        (1, clean_texts[1]),
        (3, None),
        (4, "BUY NOW " * 50),
        (5, clean_texts[1] + " indeed"),
        (6, f"{generate_text(4, 50)} {QUESTION}"),
        (7, pii_template.format("ann@example.org")),
    ]
    docs = corpus(*rows).withColumn("n_chars", F.length("text").cast("bigint"))
    input_dtypes, ids_by_stage = docs.dtypes, []
    for name, stage in STAGES[:-1]:
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        docs = spark.read.parquet(f"{data_dir}/{name}")
        assert docs.dtypes == input_dtypes
        ids_by_stage.append(sorted(row.doc_id or 0 for row in docs.collect()))
    assert ids_by_stage == [
        [0, 1, 1, 2, 5, 6, 7],
        [0, 1, 2, 6, 7],
        [0, 1, 2, 7],
        [0, 1, 2, 7],
    ]
    assert docs.where("n_chars <> length(text)").isEmpty()

    segments = STAGES[-1][1](spark, docs, data_dir).orderBy("start").collect()
    for doc_id, text in {**clean_texts, 7: pii_template.format("[EMAIL]")}.items():
        ids = b"".join(segment.ids for segment in segments if segment.doc_id == doc_id)
        assert np.frombuffer(ids, ID_TYPE).tolist() == [
            *encode(WORD_TOKENIZER, text),
            1,
        ]


def test_pipeline_handles_empty_corpus(spark, corpus, data_dir):
    corpus().write.parquet(f"{data_dir}/documents.parquet")
    assert run(spark, data_dir).isEmpty()
