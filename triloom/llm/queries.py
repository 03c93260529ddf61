"""Queries that run each operator with production settings on a directory of corpus tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triloom.llm.corpus import is_held_out, read_corpus_table, text_key
from triloom.llm.decontamination import flag_contaminated
from triloom.llm.language_id import LanguageModel
from triloom.llm.packing import Limits, pack
from triloom.llm.pii.detector import PiiDetector, bootstrap_examples, is_proven
from triloom.llm.pii.patterns import PATTERN_KINDS
from triloom.llm.quality_classifier import QualityModel, extract_style_features
from triloom.llm.quality_rules import BASE_POLICY, Ledger
from triloom.llm.sharding import assign_shards
from triloom.llm.simhash import group_near_duplicates
from triloom.llm.token_counts import count_tokens
from triloom.llm.token_files import write_token_files
from triloom.llm.tokens import resolve_tokenizer_path
from triloom.operators.skew import lookup_join
from triloom.scratch import create_temp_folder

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
LANGUAGE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
FILE_END_ID = 2
SEQUENCE_END_ID = 1
SEQUENCE_LIMITS = Limits(tokens=2_048, segments=128, loss_tokens=2_048)
TOKEN_LIMIT = 512
SHARDS = 40
RECORD_HEADER_BYTES = 16
QUALITY_THRESHOLD = 0.3


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its near-duplicate group."""
    groups = group_near_duplicates(read_corpus_table(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on the training split."""
    documents = read_corpus_table(spark, data_dir)
    model = LanguageModel.fit(
        documents.where(~is_held_out()), resolve_tokenizer_path(LANGUAGE_VOCABULARY)
    )
    predictions = model.predict(documents.select("doc_id", "text"))
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main metrics and its results under the base and standard policies."""
    results = Ledger.record(read_corpus_table(spark, data_dir)).judged()
    base_failed = (~BASE_POLICY.keeps(F.col("failure_bits"))).alias("base_failed")
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return results.select("doc_id", *metric_cols, base_failed, "kept", "failure_bits")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that overlap the benchmark and report the best-matching item for each."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return flag_contaminated(read_corpus_table(spark, data_dir), benchmark)


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to token files, then read each document back and checksum its token ids."""
    token_files = write_token_files(
        read_corpus_table(spark, data_dir),
        create_temp_folder(spark, "tokens"),
        resolve_tokenizer_path(WORD_TOKENIZER),
        FILE_END_ID,
    )
    return token_files.documents().withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def pack_documents(documents: DataFrame) -> DataFrame:
    """Pack documents into training sequences and return segments with token ids and checksums."""
    segments = pack(
        documents,
        resolve_tokenizer_path(WORD_TOKENIZER),
        SEQUENCE_END_ID,
        SEQUENCE_LIMITS,
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return segments.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packing_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document segment in the packed training sequences."""
    return pack_documents(read_corpus_table(spark, data_dir)).drop("ids")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the token limit."""
    counts = count_tokens(
        read_corpus_table(spark, data_dir), resolve_tokenizer_path(BYTE_TOKENIZER)
    )
    return counts.drop("overlap").withColumn(
        "over_limit", F.col("n_tokens") > TOKEN_LIMIT
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the validated spans."""

    def serialize_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter("spans", lambda span: span["kind"] == kind)
        return F.size(matching_spans).cast("bigint").alias(f"n_{kind}")

    documents = read_corpus_table(spark, data_dir).select("doc_id", "text")
    detections = PiiDetector.fit(bootstrap_examples(documents)).find(documents)
    digest = F.sha2(serialize_spans(F.filter("spans", is_proven)), 256).alias(
        "base_sha256"
    )
    spans = serialize_spans(F.col("spans")).alias("spans")
    return detections.select("doc_id", *map(count_spans, PATTERN_KINDS), digest, spans)


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to shards balanced by byte size, co-locating identical texts."""
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    records = read_corpus_table(spark, data_dir).select(
        "doc_id",
        (F.length(text_bytes).cast("bigint") + RECORD_HEADER_BYTES).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        text_key(),
    )
    assignments = assign_shards(
        records, F.col("text_key"), F.col("size"), shards=SHARDS
    )
    return assignments.drop("text_key").withColumn(
        "grown_shard", F.lit(None).cast("int")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with a PU model fitted on the training split's positive labels."""
    features = extract_style_features(read_corpus_table(spark, data_dir))
    training_df = features.where(~is_held_out())
    positive_labels = read_corpus_table(spark, data_dir, "labels").where("quality = 1")
    positive_ids = positive_labels.select(
        F.col("doc_id").cast(features.schema["doc_id"].dataType)
    ).distinct()
    model = QualityModel.fit(
        lookup_join(training_df, positive_ids, "doc_id", "semi"), training_df
    )
    scored = features.select("doc_id", is_held_out(), model.score())
    scored = scored.toDF("doc_id", "held_out", "score")
    return scored.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


QUERIES = (
    simhash_groups,
    language_predictions,
    quality_verdicts,
    benchmark_contamination,
    token_file_contents,
    packing_layout,
    token_counts,
    personal_data_spans,
    shard_assignment,
    quality_scores,
)
