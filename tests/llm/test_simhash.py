"""Tests for SimHash fingerprints and connected components against an all-pairs reference."""

import random
import re
import string
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tests.comparing import assert_same_rows
from tests.llm.odd_texts import EDGE_CASE_ROWS, generate_text
from triloom.llm.byte_index import find_spanning_links
from triloom.llm.corpus import read_corpus_table
from triloom.llm.queries import simhash_groups
from triloom.llm.simhash import drop_near_duplicates, group_near_duplicates


def reference_fingerprint(text: str | None) -> int:
    normalized = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x20\x09-\x0D]+", normalized)
    shingles = (
        [words[n : n + 4] for n in range(max(1, len(words) - 3))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def reference_components(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def reference_close_pairs(values, distance):
    return [
        (a, b)
        for a, b in combinations(values, 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    ]


def reference_groups(rows) -> list[tuple]:
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    values = {value for _, value in fingerprints}
    groups = reference_components(values, reference_close_pairs(values, 4))
    return [
        (
            i,
            value,
            min(
                (j for j, v in fingerprints if v in groups[value] and j is not None),
                default=None,
            ),
        )
        for i, value in fingerprints
    ]


@pytest.mark.parametrize(
    ("distance", "cell_limit"), [(0, 4096), (4, 4096), (4, 60), (7, 4096)]
)
def test_spanning_links_preserve_connected_components(
    table, at_scale, distance, cell_limit
):
    rng, values = random.Random(distance), set()
    for _ in range(40):
        value = rng.getrandbits(64)
        for _ in range(8):
            changed_bytes = rng.sample(range(8), min(8, distance + rng.randrange(2)))
            value ^= sum(1 << 8 * byte + rng.randrange(8) for byte in changed_bytes)
            values.add(to_signed_int64(value))
    varying_bits = rng.sample(range(64), 24)
    values |= {
        to_signed_int64(sum(1 << bit for bit in rng.sample(varying_bits, 6)))
        for _ in range(300)
    }
    fingerprints_df = table("fingerprint bigint", *([value] for value in values))
    links = find_spanning_links(fingerprints_df, distance, cell_limit).collect()
    assert reference_components(values, links) == reference_components(
        values, reference_close_pairs(values, distance)
    )


def test_groups_match_reference_on_edge_cases_and_near_duplicates(corpus, at_scale):
    words = generate_text(9, 400).split()
    variants = [
        " ".join([*words[:n], "changed", *words[n + 1 :]]) for n in range(0, 400, 8)
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(variants, 100),
        *((n, "one text") for n in range(1000, 1040)),
    ]
    expected = [
        (i, to_signed_int64(value), min_id)
        for i, value, min_id in reference_groups(rows)
    ]
    assert_same_rows(group_near_duplicates(corpus(*rows)), expected)


def test_deduplication_retains_one_complete_row_per_group(corpus):
    first, second, third = (generate_text(seed, 300) for seed in range(3))
    expected_rows = [(1, None), (4, first + " more"), (4, second), (None, third)]
    duplicates = [(2, ""), (5, first), (None, first), (4, second), (None, third)]
    documents = corpus(*duplicates, *expected_rows).withColumn(
        "tags", F.create_map(F.lit(1), F.lit(2))
    )
    deduplicated_df = drop_near_duplicates(documents)
    assert deduplicated_df.dtypes == documents.dtypes
    assert_same_rows(deduplicated_df.drop("tags"), corpus(*expected_rows))


def test_empty_corpus_has_no_groups(corpus):
    assert group_near_duplicates(corpus()).isEmpty()


def test_groups_match_reference_on_sample_corpus(spark, small_data):
    rows = read_corpus_table(spark, small_data).select("doc_id", "text").collect()
    expected = [
        (i, f"{value:016x}", min_id) for i, value, min_id in reference_groups(rows)
    ]
    assert_same_rows(simhash_groups(spark, small_data), expected)
