"""Test spaced-seed matching against brute-force alignment, using synthetic benchmark items."""

import random
import re

import numpy as np
import pytest

from tests.comparing import assert_same_rows
from tests.llm.odd_texts import EDGE_CASE_ROWS, generate_text
from tests.measuring import rows_moved
from triloom.llm import decontamination
from triloom.llm.corpus import read_corpus_table
from triloom.llm.decontamination import (
    Sensitivity,
    drop_contaminated,
    flag_contaminated,
)
from triloom.llm.queries import benchmark_contamination

BENCHMARK_SCHEMA = "item_id int, text string"


def has_overlap(doc_tokens: list[str], item_tokens: list[str]) -> bool:
    if len(item_tokens) < 8:
        return doc_tokens == item_tokens
    match_matrix = np.equal.outer(np.array(doc_tokens), np.array(item_tokens))
    alignments = (
        match_matrix.diagonal(shift)
        for shift in range(1 - len(doc_tokens), len(item_tokens))
    )
    min_matches = min(11, len(item_tokens) - 1)
    return any(
        np.convolve(matches, np.ones(13)).max() >= min_matches for matches in alignments
    )


@pytest.mark.parametrize(
    "settings",
    [{}, {"MAX_FILTER_BITS": 64}, {"CROWDED_CONTEXTS": 0}],
    ids=["roomy_filter", "saturated_filter", "all_seeds_crowded"],
)
def test_flags_match_brute_force_alignment(
    corpus, table, at_scale, monkeypatch, settings
):
    for name, value in settings.items():
        monkeypatch.setattr(decontamination, name, value)
    rng = random.Random(2)
    items = [
        generate_text(size, size).split() for size in (7, 8, 10, 11, 12, 13, 14, 20, 30)
    ]
    texts = []
    for doc_id in range(150):
        mutation_rate, item = rng.choice([0, 0.1, 0.2, 0.3]), rng.choice(items)
        mutated = ["other" if rng.random() < mutation_rate else word for word in item]
        prefix, suffix = (
            generate_text(doc_id + n, rng.randrange(4)).split() for n in (1000, 1001)
        )
        texts.append(prefix + mutated + suffix)
    flagged = flag_contaminated(
        corpus(*enumerate(map(" ".join, texts))),
        table(BENCHMARK_SCHEMA, *enumerate(map(" ".join, items))),
    )
    matches = [
        [n for n, item in enumerate(items) if has_overlap(text, item)] for text in texts
    ]
    assert 40 < sum(map(bool, matches)) < 110
    expected = [
        (n, bool(ids), len(ids), min(ids, default=None))
        for n, ids in enumerate(matches)
    ]
    short_item_counts = [
        int(f" {' '.join(items[0])} " in f" {' '.join(text)} ") for text in texts
    ]
    assert_same_rows(
        flagged, [(*row, count) for row, count in zip(expected, short_item_counts)]
    )


def test_shared_template_does_not_cause_join_explosion(spark, table):
    template = "which one of the following is true of"
    size = 2_000
    items = [
        (n, f"{template} " + " ".join(f"item{n}x{k}" for k in range(5)))
        for n in range(size)
    ]
    texts = [(n, f"{template} {generate_text(n, 10)}") for n in range(size)]
    texts[7] = (
        7,
        items[1_234][1].replace("item1234x1", "one").replace("item1234x3", "two"),
    )
    with rows_moved(spark) as row_counts:
        documents = table("doc_id bigint, text string", *texts)
        flagged = flag_contaminated(documents, table(BENCHMARK_SCHEMA, *items)).where(
            "contaminated"
        )
        assert_same_rows(flagged, [(7, True, 1, 1_234, 0)])
    assert row_counts["made"] < size * size / 10


@pytest.mark.parametrize("size", [64, 65])
def test_long_shared_template_counts_all_items_and_reports_best_match(
    corpus, table, size
):
    template = " ".join(f"word{k}" for k in range(40))
    other = generate_text(9, 12)
    items = [
        (n, f"{template} " + " ".join(f"item{n}x{k}" for k in range(4)))
        for n in range(size)
    ]
    documents = corpus(
        (1, template), (2, items[37][1]), (3, f"{other} {template}"), (4, other)
    )
    flagged = flag_contaminated(
        documents, table(BENCHMARK_SCHEMA, *items, (None, other))
    )
    expected = [(1, size, 0), (2, size, 37), (3, size + 1, 0), (4, 1, None)]
    assert_same_rows(flagged.select("doc_id", "n_items", "item_id"), expected)


def test_detects_items_of_8_to_11_tokens_with_one_substitution(corpus, table):
    items = {size: [f"item{size}x{k}" for k in range(size)] for size in range(8, 12)}
    texts = [
        (
            size,
            " ".join(
                ["so", *words[:position], "other", *words[position + 1 :], "then"]
            ),
        )
        for size, words in items.items()
        for position in range(size)
    ]
    benchmark = table(
        BENCHMARK_SCHEMA, *((size, " ".join(words)) for size, words in items.items())
    )
    expected = [(size, True, 1, size, 0) for size, _ in texts]
    assert_same_rows(flag_contaminated(corpus(*texts), benchmark), expected)


def test_short_items_are_counted_separately_and_drop_only_full_matches(corpus, table):
    benchmark = table(BENCHMARK_SCHEMA, (1, "Who built the old mill?"), (2, "granite"))
    clean_rows = [
        (2, "so who built the old mill of granite, all granite"),
        (3, "who built the new mill"),
    ]
    documents = corpus((1, "who built the OLD mill"), *clean_rows)
    expected = [(1, True, 1, 1, 1), (2, False, 0, None, 2), (3, False, 0, None, 0)]
    assert_same_rows(flag_contaminated(documents, benchmark), expected)
    assert_same_rows(drop_contaminated(documents, benchmark), corpus(*clean_rows))


def test_drops_obfuscated_matches_and_preserves_edge_case_rows(corpus, table):
    question = generate_text(77, 15)
    chinese = "天地玄黄宇宙洪荒日月盈昃辰宿列张"
    contaminated = [
        (50, "“" + question.upper().replace(" ", ", ") + "”"),
        (20, f"{generate_text(78, 20_000)} {question}"),
        (None, f"他说：{chinese[:7]}、{chinese[7:]}。"),
    ]
    benchmark = table(
        BENCHMARK_SCHEMA,
        (1, question),
        (1, question),
        (None, chinese),
        (3, None),
        (4, ""),
    )
    assert_same_rows(
        drop_contaminated(corpus(*EDGE_CASE_ROWS, *contaminated), benchmark),
        corpus(*EDGE_CASE_ROWS),
    )


def test_empty_tables(corpus, odd_corpus, table):
    assert flag_contaminated(
        corpus(), table(BENCHMARK_SCHEMA, (1, generate_text(1, 20)))
    ).isEmpty()
    expected = [(doc_id, False, 0, None, 0) for doc_id, _ in EDGE_CASE_ROWS]
    assert_same_rows(flag_contaminated(odd_corpus, table(BENCHMARK_SCHEMA)), expected)


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="steps over"):
        Sensitivity(masks=("1111111",))


def test_flags_sample_documents_containing_benchmark_items(spark, medium_data):
    def read_normalized(table_name: str) -> dict[int, str]:
        rows = read_corpus_table(spark, medium_data, table_name).collect()
        return {row[0]: " ".join(re.findall(r"\w+", row.text.lower())) for row in rows}

    items = read_normalized("benchmark").values()
    expected = [
        (i, any(item in text for item in items))
        for i, text in read_normalized("documents").items()
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    flagged = benchmark_contamination(spark, medium_data)
    assert_same_rows(flagged.select("doc_id", "contaminated"), expected)
