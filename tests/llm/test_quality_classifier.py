"""Tests that positive-unlabelled (PU) learning recovers the class prior and quality labels."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.llm.odd_texts import EDGE_CASE_ROWS
from triloom.llm.corpus import is_held_out, read_corpus_table
from triloom.llm.quality_classifier import QualityModel, extract_style_features
from triloom.llm.queries import quality_scores


@pytest.mark.parametrize("prior", [0.3, 0.8])
def test_recovers_class_prior_and_labels(table, prior):
    rng = np.random.default_rng(4)

    def generate_samples(is_good: np.ndarray):
        points = rng.normal(0.3, 0.1, (len(is_good), 3)) + np.outer(
            is_good, [0.35, 0.25, 0]
        )
        rows = zip(is_good.tolist(), points.tolist())
        return table("good boolean, features array<double>", *rows)

    model = QualityModel.fit(
        generate_samples(np.ones(1500, bool)),
        generate_samples(rng.random(5000) < prior),
    )
    assert model.prior == pytest.approx(prior, abs=0.04)
    is_correct = (model.score() > 0.5) == F.col("good")
    assert (
        generate_samples(rng.random(2000) < prior).where(is_correct).count()
        >= 0.96 * 2000
    )


def test_scores_edge_case_documents(odd_corpus, table):
    features_df = extract_style_features(odd_corpus)
    null_df = table("doc_id bigint, features array<double>", (1, None))
    model = QualityModel.fit(
        features_df.where("doc_id = 20").union(null_df), features_df, prior=0.5
    )
    scores = features_df.select("doc_id", model.score()).collect()
    assert_same_rows([row[:1] for row in scores], [row[:1] for row in EDGE_CASE_ROWS])
    assert all(0 <= score <= 1 for _, score in scores)
    assert dict(scores)[0] == dict(scores)[1]


def test_score_defaults_to_half_when_either_training_set_is_empty(corpus):
    df = extract_style_features(corpus((1, "word")))
    empty_df = extract_style_features(corpus())
    for positive_df, unlabelled_df in (
        (empty_df, df),
        (df, empty_df),
        (empty_df, empty_df),
    ):
        assert_same_rows(
            df.select(QualityModel.fit(positive_df, unlabelled_df).score()), [[0.5]]
        )


def test_predicts_held_out_quality_from_positive_training_labels_only(
    spark, medium_data, tmp_path
):
    labels = read_corpus_table(spark, medium_data, "labels")
    scores = quality_scores(spark, medium_data)
    rates_df = (
        scores.where("held_out")
        .join(labels, "doc_id")
        .groupBy("quality")
        .avg("predicted")
    )
    positive_rates = dict(rates_df.collect())
    assert positive_rates[1] >= 0.97 and positive_rates[0] <= 0.2

    read_corpus_table(spark, medium_data).write.parquet(f"{tmp_path}/documents.parquet")
    labels.where(~is_held_out()).where("quality = 1").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    refit_scores = quality_scores(spark, str(tmp_path))
    expected, actual = (
        dict(df.select("doc_id", "score").collect()) for df in (scores, refit_scores)
    )
    assert actual == pytest.approx(expected, abs=1e-6)
