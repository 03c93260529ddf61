"""Tests for the quality ledger against SQL, known violations and individually applied policies."""

from dataclasses import replace

import pytest

from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm.odd_texts import EDGE_CASE_ROWS, generate_text
from triloom.llm.quality_rules import (
    POLICIES,
    RULES,
    STANDARD_POLICY,
    Ledger,
    drop_low_quality,
    rule_mask,
)
from triloom.llm.queries import quality_verdicts

WORDS = generate_text(0, 60).split()
LINES = [" ".join(WORDS[start : start + 6]) for start in range(0, 60, 6)]
# Synthetic texts, each paired with the rules it violates.
RULE_VIOLATION_CASES = [
    (" ".join(WORDS), []),
    (" ".join(WORDS[:19]), ["too_short"]),
    (" ".join(WORDS + WORDS[:12]), ["repeated_passages"]),
    ("# ".join(WORDS), ["symbol_heavy"]),
    (" ".join(WORDS).upper(), ["shouting"]),
    (" ".join(f"{word} {word}" for word in WORDS), ["stuttering"]),
    ("� ".join(WORDS), ["damaged_encoding"]),
    (" 1234 ".join(WORDS), ["few_letters"]),
    ("abcdefghij ".join(WORDS), ["odd_word_length"]),
    ("\nagain\n".join(LINES), ["repeated_lines"]),
    ("".join(f"- {line}...\n" for line in LINES), ["mostly_bullets", "trailing_off"]),
]


@pytest.fixture
def spoiled(corpus):
    return corpus(
        *((doc_id, text) for doc_id, (text, _) in enumerate(RULE_VIOLATION_CASES))
    )


def test_verdicts_match_sql_on_sample_corpus(spark, medium_data):
    assert_matches_sql(
        quality_verdicts(spark, medium_data), quality_verdicts, medium_data
    )


def test_verdicts_match_sql_on_edge_cases(spark, corpus, spoiled, tmp_path, at_scale):
    ngram_rows = [
        (30, "a " * 8),
        (31, "a " * 9),
        (32, "a b c d"),
        (33, "e f g h a b c d e f g h"),
    ]
    documents = corpus(*EDGE_CASE_ROWS, *ngram_rows).union(spoiled).coalesce(1)
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    assert_matches_sql(
        quality_verdicts(spark, str(tmp_path)), quality_verdicts, str(tmp_path)
    )


def test_persisted_ledger_records_failure_bits_and_applies_policies(
    spark, spoiled, tmp_path
):
    Ledger.record(spoiled, f"{tmp_path}/ledger")
    ledger = Ledger.load(spark, f"{tmp_path}/ledger")
    assert_same_rows(
        ledger.entries.select("doc_id", "failure_bits"),
        [
            (doc_id, rule_mask(*rules))
            for doc_id, (_, rules) in enumerate(RULE_VIOLATION_CASES)
        ],
    )
    retained_ids = {
        version: {row.doc_id for row in ledger.judged(policy).where("kept").collect()}
        for version, policy in POLICIES.items()
    }
    assert retained_ids == {"v1": {0, *range(3, 11)}, "v2": {0, 7, 8, 9}}


def test_ablations_match_applying_each_modified_policy(spoiled):
    ledger = Ledger.record(spoiled)
    policy = STANDARD_POLICY

    def count_retained(**masks) -> int:
        return ledger.judged(replace(policy, **masks)).where("kept").count()

    ablations = ledger.ablations().collect()
    baseline = count_retained()
    assert [row.rule for row in ablations] == list(RULES)
    for row in ablations:
        bit = rule_mask(row.rule)
        assert row.failing == 1
        assert (
            row.regained
            == count_retained(fatal=policy.fatal & ~bit, minor=policy.minor & ~bit)
            - baseline
        )
        assert row.lost_if_fatal == baseline - count_retained(fatal=policy.fatal | bit)


def test_drop_low_quality_preserves_valid_rows(corpus):
    valid_rows = [
        (1, generate_text(1, 50)),
        (1, generate_text(1, 50)),
        (None, generate_text(2, 50)),
    ]
    assert_same_rows(
        drop_low_quality(corpus(*valid_rows, (1, "short"), (2, None))),
        corpus(*valid_rows),
    )


def test_ledger_handles_empty_corpus(corpus):
    ledger = Ledger.record(corpus())
    assert ledger.judged().isEmpty()
    assert_same_rows(ledger.ablations(), [(rule, 0, 0, 0, 0) for rule in RULES])
