"""Detect exact and approximate benchmark contamination in documents using spaced seeds.

A seed is the hash of the tokens that a mask such as ``1101`` selects at a given position. The masks
are chosen so that at least one skips all substituted tokens in an overlap, wherever they occur.
Corpus seeds are joined to benchmark seeds, and each hit is verified by comparing the surrounding
tokens.

Items generated from one template share seeds, so a hit on such a seed would have to be compared
with every one of them. These hot seeds are instead expanded into all extensions that prove an
overlap, and the extensions become the join key. This flags the same texts at a cost that does not
grow with the number of items.

Tokens are lowercased runs of letters and digits, or single Chinese or Japanese characters, so
matching ignores case, punctuation and spacing.
"""

import json
import sys
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from triloom.llm.arrays import Parts, strip_punctuation, split_words
from triloom.llm.corpus import text_key, row_as_struct, sanitize_text
from triloom.llm.item_credit import attribute_hits_to_items
from triloom.llm.tasks import Batches, slice_text_batches
from triloom.operators.sizing import repartition_small_scan
from triloom.operators.skew import HotKeys, lookup_join
from triloom.scratch import materialize, materialize_with_metric

# Caps the broadcast Bloom filter at 32 MB. Hitting the cap only adds false positives to the join.
MAX_FILTER_BITS = 2**28
# A seed with more benchmark contexts than this is hot: it is cheaper to extend than to compare.
CROWDED_CONTEXTS = 64
_FILTER_BITS_PER_SEED = 256
_PROBE_SHIFTS = (8, 36)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SEED_BATCH_SIZE = 65_536
# Padding for context positions outside the text. No token hashes to either, so neither matches.
_PAST_DOCUMENT, _PAST_ITEM = 0, 1
_SEED_SCHEMA = (
    "n_tokens bigint, position bigint, mask int, seed bigint, context array<int>"
)


def _mask_positions(mask: str) -> list[int]:
    return [pos for pos, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class Sensitivity:
    """Matching thresholds and seed masks for overlap detection.

    An overlap is ``window`` aligned tokens with at most ``substitutions`` mismatches. Items too
    short for that allow one mismatch. Items with fewer than ``shortest_item`` tokens must match
    in full. Since that can happen by chance, they are counted separately and only contaminate a
    text that contains nothing else. Masks that could miss an overlap raise ``ValueError``.
    """

    masks: tuple[str, ...] = ("11101111", "1100110111", "11101001011")
    window: int = 13
    substitutions: int = 2
    shortest_item: int = 8

    def __post_init__(self) -> None:
        if any(
            set(mask) - {"0", "1"} or mask.strip("0") != mask for mask in self.masks
        ):
            raise ValueError("a mask is made of 0 and 1, and starts and ends with 1")
        placements = [
            {shift + pos for pos in _mask_positions(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(substituted) for placement in placements):
                raise ValueError(
                    f"no mask steps over changes at the positions {substituted}"
                )
        if min(map(len, self.masks)) > self.shortest_item:
            raise ValueError("no mask fits into the shortest item")
        if self.shortest_item > self.window:
            raise ValueError("the shortest item must fit into the window")

    @property
    def seeding(self) -> list[tuple[str, range]]:
        """All masks, each paired with the range of item lengths (in tokens) it applies to.

        The masks for medium-length items have one gap, which skips a substituted token when the
        mask is aligned to the item's first or second token. Items shorter than ``shortest_item``
        use contiguous masks that cover the entire item.
        """
        width = self.shortest_item - 1
        min_long_length = max(width, self.window - self.substitutions) + 1
        gapped_masks = [
            f"{'1' * gap}0".ljust(width, "1").rstrip("0")
            for gap in range(1, max(2, width), 2)
        ]
        return [
            *((mask, range(min_long_length, sys.maxsize)) for mask in self.masks),
            *(
                (mask, range(self.shortest_item, min_long_length))
                for mask in gapped_masks
            ),
            *(("1" * n, range(n, n + 1)) for n in range(1, self.shortest_item)),
        ]

    @property
    def context(self) -> range:
        """The offsets from a seed's first token that span every window containing the seed."""
        lookback = max(
            min(lengths.stop - 1, self.window) - len(mask)
            for mask, lengths in self.seeding
        )
        return range(-lookback, self.window)

    def needed(self, n_tokens: int) -> int:
        """Return how many tokens in a window must match for an item of length ``n_tokens``."""
        if n_tokens < self.shortest_item:
            return n_tokens
        return min(
            n_tokens - min(1, self.substitutions), self.window - self.substitutions
        )

    def extensions(self, mask: str, item_lengths: range) -> list[list[int]]:
        """Return the minimal sets of context positions that cover the seed and prove an overlap."""
        seed_positions = [pos - self.context.start for pos in _mask_positions(mask)]
        window_sizes = (
            [self.window] if item_lengths.stop == sys.maxsize else item_lengths
        )
        candidates = {
            positions
            for size in window_sizes
            for start in range(seed_positions[-1] + 1 - size, seed_positions[0] + 1)
            for positions in combinations(range(start, start + size), self.needed(size))
        }
        return sorted(
            list(positions)
            for positions in candidates
            if set(seed_positions) <= set(positions)
        )


def find_overlaps(
    documents: DataFrame, benchmark: DataFrame, sensitivity: Sensitivity = Sensitivity()
) -> tuple[DataFrame, DataFrame]:
    """Return the verified hits for each distinct text, and a passage-to-item mapping.

    Each hit has a ``text_key``, the ``position`` and ``mask`` of its seed, and the matched
    ``passage``. ``is_short`` marks hits on items shorter than ``shortest_item``, and
    ``is_evidence`` marks hits that contaminate the text. The second DataFrame lists every
    ``item_id`` for each ``passage``.

    A Bloom filter of benchmark seeds discards nearly all corpus seeds as they are generated, so
    shuffle size scales with the amount of contamination rather than with the corpus.
    """
    items = benchmark.select(
        F.col("item_id").cast("bigint"), sanitize_text().alias("text")
    )
    generate_item_seeds = partial(
        _generate_seeds, sensitivity, range(len(sensitivity.seeding)), _PAST_ITEM, None
    )
    min_matches = F.lit(
        [sensitivity.needed(length) for length in range(sensitivity.window + 1)]
    )
    item_passages = materialize(
        items.mapInArrow(generate_item_seeds, f"item_id bigint, {_SEED_SCHEMA}")
        .withColumn(
            "needed",
            min_matches[F.least("n_tokens", F.lit(sensitivity.window)).cast("int")],
        )
        .select(
            "item_id", "mask", "seed", F.col("context").alias("item_context"), "needed"
        )
        .withColumn("passage", F.xxhash64("seed", "item_context", "needed"))
    )
    benchmark_seeds = materialize(item_passages.drop("item_id").distinct())
    counts_by_mask = dict(benchmark_seeds.groupBy("mask").count().collect())
    bloom_filter = _build_bloom_filter(benchmark_seeds, sum(counts_by_mask.values()))
    texts = repartition_small_scan(documents, "doc_id").select(
        text_key(), sanitize_text().alias("text")
    )
    generate_candidates = partial(
        _generate_seeds,
        sensitivity,
        sorted(counts_by_mask),
        _PAST_DOCUMENT,
        bloom_filter,
    )
    candidates = materialize(
        texts.mapInArrow(
            generate_candidates, f"text_key binary, {_SEED_SCHEMA}"
        ).distinct()
    )
    hits, item_passages = _find_hits(
        candidates, benchmark_seeds, item_passages, sensitivity
    )
    verified = hits.where(_max_window_matches(sensitivity) >= F.col("needed"))
    is_short_by_mask = [
        lengths.start < sensitivity.shortest_item for _, lengths in sensitivity.seeding
    ]
    is_short = F.lit(is_short_by_mask)[F.col("mask")]
    flags = {
        "is_short": is_short,
        "is_evidence": ~is_short | F.expr("n_tokens = needed"),
    }
    return (
        verified.withColumns(flags).drop("seed", "context", "item_context"),
        item_passages,
    )


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, sensitivity: Sensitivity = Sensitivity()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and ``item_id`` for each document.

    A final column, ``n_short_items``, counts fully matched items shorter than ``shortest_item``.

    ``item_id`` is the item with the most hits, with ties broken by lowest id. Null and empty texts
    in either table never match, and long texts are not truncated. Rows with null or duplicate ids
    are evaluated on their own text, and extra columns are ignored. Empty input returns no rows,
    and an empty benchmark flags nothing.
    """
    hits, item_passages = find_overlaps(documents, benchmark, sensitivity)
    hit_key = F.struct("position", "mask").alias("hit")
    count_groups = F.array(
        F.when(F.col("is_evidence"), False), F.when(F.col("is_short"), True)
    )
    hits = hits.withColumn("apart", F.explode(F.array_compact(count_groups)))
    hits = hits.select(
        F.struct("text_key", "apart").alias("subject"), hit_key, "passage"
    )
    is_short_group = F.col("subject.apart")
    matches_by_text = materialize(
        attribute_hits_to_items(hits, item_passages)
        .groupBy(F.col("subject.text_key").alias("text_key"))
        .agg(
            *(
                F.max(F.when(~is_short_group, F.col(name))).alias(name)
                for name in ("n_items", "item_id")
            ),
            F.max(F.when(is_short_group, F.col("n_items"))).alias("n_short_items"),
        )
    )
    return lookup_join(
        documents.select("doc_id", text_key()), matches_by_text, "text_key", "left"
    ).select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        "item_id",
        F.coalesce("n_short_items", F.lit(0)).alias("n_short_items"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, sensitivity: Sensitivity = Sensitivity()
) -> DataFrame:
    """Drop the rows ``flag_contaminated`` would flag, keeping all columns regardless of name."""
    hits, _ = find_overlaps(documents, benchmark, sensitivity)
    contaminated_keys = materialize(
        hits.where("is_evidence").select("text_key").distinct()
    )
    keyed = documents.select(text_key(), "doc_id", row_as_struct(documents))
    return lookup_join(keyed, contaminated_keys, "text_key", "anti").select("row.*")


def _find_hits(
    candidates: DataFrame,
    benchmark_seeds: DataFrame,
    item_seeds: DataFrame,
    sensitivity: Sensitivity,
) -> tuple[DataFrame, DataFrame]:
    """Return the context pairs to verify (bounded per seed) and the passage-to-item mapping."""
    hot_seeds, n_hot_seeds = materialize_with_metric(
        benchmark_seeds.groupBy("seed")
        .count()
        .where(F.col("count") > CROWDED_CONTEXTS),
        F.count("*"),
    )
    join = partial(lookup_join, spread_by=["text_key", "position"])
    join_on_seed = partial(
        join, candidates, on="seed", hot=HotKeys.of(candidates, "seed")
    )
    item_passages = item_seeds.select("passage", "item_id")
    if not n_hot_seeds:
        return join_on_seed(benchmark_seeds.drop("mask")), item_passages
    cold_contexts, hot_contexts = (
        lookup_join(benchmark_seeds, hot_seeds, "seed", how) for how in ("anti", "semi")
    )
    benchmark_extensions = materialize(
        _build_sufficient_extensions(hot_contexts, sensitivity)
        .groupBy("passage")
        .agg(F.min(F.struct("needed", "item_context")).alias("example"))
        .select("passage", "example.*")
    )
    candidate_extensions = _extend_seeds(
        join_on_seed(hot_seeds, how="semi"), "context", sensitivity
    ).drop("places")
    hits = join_on_seed(cold_contexts.drop("mask")).unionByName(
        join(candidate_extensions, benchmark_extensions, "passage")
    )
    item_extensions = _build_sufficient_extensions(
        lookup_join(item_seeds, hot_seeds, "seed", "semi"), sensitivity
    )
    return hits, item_passages.union(item_extensions.select(item_passages.columns))


def _build_sufficient_extensions(
    item_seeds: DataFrame, sensitivity: Sensitivity
) -> DataFrame:
    """Return the seed extensions whose size equals their item's required match count."""
    extended = _extend_seeds(item_seeds, "item_context", sensitivity)
    return extended.where(F.size("places") == F.col("needed"))


def _extend_seeds(
    seeds: DataFrame, context: str, sensitivity: Sensitivity
) -> DataFrame:
    """Explode seeds into extensions, adding their positions (``places``) and hash (``passage``)."""
    extensions_json = json.dumps(
        [sensitivity.extensions(*entry) for entry in sensitivity.seeding]
    )
    extensions = F.from_json(F.lit(extensions_json), "array<array<array<int>>>")[
        F.col("mask")
    ]
    tokens = F.transform("places", lambda pos: F.col(context)[pos])
    exploded = seeds.withColumn("places", F.explode(extensions))
    return exploded.withColumn("passage", F.xxhash64("seed", "places", tokens))


def _max_window_matches(sensitivity: Sensitivity) -> Column:
    """Count the matching tokens of the two contexts in the best window containing the seed."""
    context_size = len(sensitivity.context)
    window = sensitivity.window
    match_exprs = [
        f"int(context[{pos}] = item_context[{pos}])" for pos in range(context_size)
    ]
    seed_end = F.lit(
        [len(mask) - sensitivity.context.start for mask, _ in sensitivity.seeding]
    )
    match_counts = (
        F.when(
            seed_end[F.col("mask")] <= end,
            F.expr(" + ".join(match_exprs[end - window : end])),
        )
        for end in range(window, context_size + 1)
    )
    return F.greatest(F.lit(0), *match_counts)


def _build_bloom_filter(
    benchmark_seeds: DataFrame, n_seeds: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Broadcast a Bloom filter and return a function giving the indices of seeds that may match."""
    n_bits = min(MAX_FILTER_BITS, _FILTER_BITS_PER_SEED << n_seeds.bit_length())
    probes = [
        F.expr(f"shiftrightunsigned(seed, {shift}) & {n_bits - 1}")
        for shift in _PROBE_SHIFTS
    ]
    nonzero_words = (
        benchmark_seeds.select(F.explode(F.array(*probes)).alias("bit"))
        .groupBy(F.expr("shiftright(bit, 6) AS word"))
        .agg(F.expr("bit_or(shiftleft(1L, int(bit & 63))) AS bits"))
        .toArrow()
    )
    bitset = np.zeros(n_bits // 64, np.int64)
    bitset[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    broadcast_bitset = benchmark_seeds.sparkSession.sparkContext.broadcast(bitset)

    def find_candidate_indices(seeds: np.ndarray) -> np.ndarray:
        indices = np.arange(len(seeds))
        for shift in _PROBE_SHIFTS:
            bit = (seeds >> shift) & (n_bits - 1)
            is_set = (broadcast_bitset.value[bit >> 6] >> (bit & 63)) & 1 == 1
            indices, seeds = indices[is_set], seeds[is_set]
        return indices

    return find_candidate_indices


def _tokenize_and_hash(texts: pa.Array) -> tuple[Parts, np.ndarray]:
    """Tokenize the texts and return the tokens with their 32-bit hashes."""
    normalized = strip_punctuation(texts, keep_digits=True)
    spaced = pc.replace_substring_regex(
        normalized, r"[\p{Han}\p{Hiragana}\p{Katakana}]", r" \0 "
    )
    tokens = split_words(spaced)
    distinct_tokens = np.asarray(tokens.distinct.cast(pa.binary()))
    hashes = np.fromiter(
        map(xxh32_intdigest, distinct_tokens), np.uint32, len(distinct_tokens)
    )
    return tokens, np.maximum(hashes, _PAST_ITEM + 1)[tokens.codes]


def _generate_seeds(
    sensitivity: Sensitivity,
    masks: Iterable[int],
    pad_value: int,
    bloom_filter: Callable[[np.ndarray], np.ndarray] | None,
    batches: Batches,
) -> Iterator[pa.RecordBatch]:
    """Yield the seeds and contexts of each ``text``, passing through the first input column."""
    for batch in slice_text_batches(batches, "text"):
        tokens, hashes = _tokenize_and_hash(batch["text"])
        for mask_id in masks:
            mask, item_lengths = sensitivity.seeding[mask_id]
            seeds = _masked_hashes(hashes, mask, mask_id)
            if bloom_filter:
                starts = bloom_filter(seeds)
            else:
                in_length_range = (tokens.counts >= item_lengths.start) & (
                    tokens.counts < item_lengths.stop
                )
                starts = np.flatnonzero(in_length_range[tokens.owner[: len(seeds)]])
            for offset in range(0, len(starts), _SEED_BATCH_SIZE):
                start = starts[offset : offset + _SEED_BATCH_SIZE]
                start = start[
                    tokens.owner[start] == tokens.owner[start + len(mask) - 1]
                ]
                row_indices = tokens.owner[start]
                yield pa.record_batch(
                    {
                        batch.column_names[0]: batch[0].take(row_indices),
                        "n_tokens": tokens.counts[row_indices],
                        "position": start - tokens.bounds[row_indices],
                        "mask": np.full(len(start), mask_id, np.int32),
                        "seed": seeds[start],
                        "context": _extract_contexts(
                            tokens, hashes, start, sensitivity.context, pad_value
                        ),
                    }
                )


def _masked_hashes(hashes: np.ndarray, mask: str, mask_id: int) -> np.ndarray:
    """Compute the seed at every position, salted with ``mask_id`` to keep masks distinct."""
    seeds = np.full(max(0, len(hashes) - len(mask) + 1), mask_id << 32, np.uint64)
    for pos in _mask_positions(mask):
        seeds += hashes[pos : pos + len(seeds)]
        seeds *= _HASH_MULTIPLIER
    return seeds.view(np.int64)


def _extract_contexts(
    tokens: Parts, hashes: np.ndarray, start: np.ndarray, offsets: range, pad_value: int
) -> pa.Array:
    positions = start[:, None] + np.array(offsets)
    row_indices = tokens.owner[start, None]
    in_bounds = (positions >= tokens.bounds[row_indices]) & (
        positions < tokens.bounds[row_indices + 1]
    )
    values = np.where(
        in_bounds, hashes.take(positions, mode="clip").view(np.int32), pad_value
    )
    return pa.FixedSizeListArray.from_arrays(values.ravel(), len(offsets)).cast(
        pa.list_(pa.int32())
    )
