"""Near-duplicate detection using connected components of similar SimHash fingerprints."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from triloom.graph.measures import component_labels
from triloom.llm.arrays import expand_indices, flatten_bytes, split_words
from triloom.llm.byte_index import find_spanning_links
from triloom.llm.corpus import text_key, row_as_struct, sanitize_text
from triloom.llm.tasks import map_text_arrays
from triloom.operators.sizing import repartition_small_scan
from triloom.operators.skew import NO_HOT_KEYS, HotKeys, lookup_join
from triloom.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 131_072


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash fingerprint of a non-null text.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Shingles are
    ASCII-lowercased, space-joined word n-grams, including duplicates. A text with fewer than
    ``shingle_words`` words is a single shingle, and a text with no words has fingerprint zero.
    """
    return map_text_arrays(
        partial(_compute_fingerprints, shingle_words), "bigint", text
    )


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each document.

    Fingerprints within Hamming distance ``max_distance`` are linked, and ``component_id`` is the
    minimum id in the connected component. No matches are missed, regardless of group size.

    Null and empty texts have fingerprint zero and so form one group. Long texts are not truncated.
    Rows with null or duplicate ids are grouped by their own texts; a group with only null ids has
    a null ``component_id``. Extra columns are ignored, and empty input returns no rows.
    """
    grouping = _Grouping.of(documents, shingle_words, max_distance)
    component_ids = grouping.classes.select(
        "fingerprint", F.col("leader.doc_id").alias("component_id")
    )
    grouped = lookup_join(grouping.rows.drop("text_key"), component_ids, "fingerprint")
    return grouped.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group: the one with the lowest id, nulls last.

    Groups match ``group_near_duplicates``, so all null and empty texts collapse to one row.
    Identical rows are deduplicated, and ties on the lowest id are broken by a content hash. Extra
    columns are preserved regardless of name, and empty input returns no rows.
    """
    classes = _Grouping.of(documents, shingle_words, max_distance).classes
    canonical_keys = classes.where("leader = first").select(
        F.col("leader").alias("rank")
    )
    # Cast to the exact materialized type so the join can reuse the aggregation's shuffle.
    sort_key = _sort_key(text_key()).cast(canonical_keys.schema["rank"].dataType)
    keyed_rows = documents.select(sort_key.alias("rank"), row_as_struct(documents))
    # Partial aggregation collapses identical rows, which may be numerous, before the shuffle.
    content_hash = F.xxhash64(F.to_json(F.col("row").dropFields("text")))
    deduplicated = keyed_rows.groupBy("rank").agg(
        F.min_by("row", content_hash).alias("row")
    )
    return lookup_join(deduplicated, canonical_keys, "rank", hot=NO_HOT_KEYS).select(
        "row.*"
    )


@dataclass(frozen=True)
class _Grouping:
    """Per-document fingerprints (``rows``) and one row per distinct fingerprint (``classes``).

    Each class holds the sort keys of its ``first`` document and of its component's canonical
    document, the ``leader``. Exact duplicates share a class, so they add no similarity search cost.
    """

    rows: DataFrame
    classes: DataFrame

    @classmethod
    def of(
        cls, documents: DataFrame, shingle_words: int, max_distance: int
    ) -> "_Grouping":
        fingerprint_col = fingerprint(sanitize_text(), shingle_words).alias(
            "fingerprint"
        )
        rows = materialize(
            repartition_small_scan(documents, "doc_id").select(
                "doc_id", text_key(), fingerprint_col
            )
        )
        min_sort_key = F.min(_sort_key(F.col("text_key"))).alias("first")
        classes = materialize(rows.groupBy("fingerprint").agg(min_sort_key))
        edges = find_spanning_links(classes.select("fingerprint"), max_distance)
        labels = component_labels(edges).toDF("fingerprint", "label")
        labelled_classes = materialize(classes.join(labels, "fingerprint"))
        canonical_keys = labelled_classes.groupBy("label").agg(
            F.min("first").alias("leader")
        )
        hot_keys = HotKeys.of(labelled_classes, "label")
        with_canonical = lookup_join(
            labelled_classes,
            canonical_keys,
            "label",
            spread_by="fingerprint",
            hot=hot_keys,
        )
        joined = classes.join(
            with_canonical.select("fingerprint", "leader"), "fingerprint", "left"
        )
        return cls(rows, joined.withColumn("leader", F.coalesce("leader", "first")))


def _sort_key(text_key_col: Column) -> Column:
    """Build a sort key that orders by id, nulls last, and breaks ties by text key."""
    return F.struct(
        F.col("doc_id").isNull().alias("no_id"),
        "doc_id",
        text_key_col.alias("text_key"),
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    words = split_words(pc.ascii_lower(texts))
    word_bytes, word_offsets = flatten_bytes(
        pc.binary_join_element_wise(words.values.cast(pa.binary()), b"", b" ")
    )
    data = word_bytes.tobytes()
    shingle_widths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(words.counts > 0, words.counts - shingle_widths + 1, 0)
    doc_indices, shingle_indices = expand_indices(shingle_counts)

    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], 1, bitorder="little"
    )
    bit_counts = np.zeros((len(texts), 8, 8))
    for start in range(0, len(doc_indices), _SHINGLE_BATCH_SIZE):
        batch_docs = doc_indices[start : start + _SHINGLE_BATCH_SIZE]
        first_word = (
            words.bounds[batch_docs]
            + shingle_indices[start : start + _SHINGLE_BATCH_SIZE]
        )
        spans = zip(
            word_offsets[first_word].tolist(),
            (word_offsets[first_word + shingle_widths[batch_docs]] - 1).tolist(),
        )
        hashes = np.array(
            [xxh64_intdigest(data[a:b], HASH_SEED) for a, b in spans], "<u8"
        )
        for byte_index, byte_values in enumerate(
            hashes.view(np.uint8).reshape(-1, 8).T
        ):
            byte_counts = np.bincount(
                256 * batch_docs + byte_values, minlength=256 * len(texts)
            )
            bit_counts[:, byte_index] += byte_counts.reshape(-1, 256) @ byte_to_bits
    majority_bits = 2 * bit_counts.reshape(-1, 64) > shingle_counts[:, None]
    return pa.array(
        np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()
    )
