"""Rule-based quality filtering that scans texts once and records failures as a bitmask.

Each rule maps to one bit of a document's ``failure_bits``. A policy is a pair of masks over these
bits, so evaluating a new policy or running a rule ablation only reads the small ledger table.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triloom.llm.corpus import row_as_struct, sanitize_text
from triloom.llm.measurements import measure_text
from triloom.operators.sizing import repartition_small_scan
from triloom.scratch import materialize

# Each rule's failure condition, as SQL over the text metrics. A rule's position is its bit index,
# and persisted ledgers depend on it: append new rules, and never change or remove existing ones.
RULES = {
    "too_short": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "symbol_heavy": "100 * n_symbols > 20 * n_words",
    "shouting": "100 * n_capital_words > 50 * n_words",
    "stuttering": "100 * n_stutter_words > 30 * n_words",
    "damaged_encoding": "100 * n_damaged_chars > word_chars",
    "few_letters": "100 * n_letter_words < 80 * n_words",
    "odd_word_length": "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "mostly_bullets": "100 * n_bullet_lines > 90 * n_lines",
    "trailing_off": "100 * n_ellipsis_lines > 30 * n_lines",
}


def rule_mask(*rule_names: str) -> int:
    """Return the bitmask for the named rules."""
    return sum(1 << list(RULES).index(name) for name in set(rule_names))


@dataclass(frozen=True)
class Policy:
    """Rejects documents that fail any ``fatal`` rule or more than ``tolerated`` ``minor`` rules."""

    version: str
    fatal: int
    minor: int = 0
    tolerated: int = 0

    def keeps(self, failure_bits: Column) -> Column:
        minor_failures = F.bit_count(failure_bits.bitwiseAND(self.minor))
        return (failure_bits.bitwiseAND(self.fatal) == 0) & (
            minor_failures <= self.tolerated
        )


BASE_POLICY = Policy("v1", fatal=rule_mask("too_short", "repeated_passages"))
STANDARD_POLICY = Policy(
    "v2",
    fatal=BASE_POLICY.fatal
    | rule_mask("symbol_heavy", "shouting", "stuttering", "damaged_encoding"),
    minor=rule_mask(
        "few_letters",
        "odd_word_length",
        "repeated_lines",
        "mostly_bullets",
        "trailing_off",
    ),
    tolerated=1,
)
POLICIES = {policy.version: policy for policy in (BASE_POLICY, STANDARD_POLICY)}


@dataclass(frozen=True)
class Ledger:
    """A materialized table of ``doc_id``, text metrics and ``failure_bits``, one row per document."""

    entries: DataFrame

    @classmethod
    def record(
        cls, documents: DataFrame, path: str | None = None, carry: bool = False
    ) -> "Ledger":
        """Evaluate every rule once and persist the ledger to a new ``path`` or for the session.

        If ``carry`` is set, each entry also includes the full input row as the struct ``row``.

        Null or empty texts have all-zero metrics and fail only ``too_short``. Long texts are not
        truncated. Rows with null or duplicate ids each get an entry, extra columns do not affect
        the rules, and empty input produces an empty ledger.
        """
        passthrough_cols = [row_as_struct(documents)] if carry else []
        metrics = repartition_small_scan(documents, "doc_id").select(
            "doc_id", *passthrough_cols, measure_text(sanitize_text()).alias("counts")
        )
        bitmask_sql = " | ".join(
            f"if({condition}, {rule_mask(name)}L, 0L)"
            for name, condition in RULES.items()
        )
        entries = metrics.select("*", "counts.*").drop("counts")
        entries = entries.withColumn("failure_bits", F.expr(bitmask_sql))
        if path is None:
            return cls(materialize(entries))
        entries.write.parquet(path)
        return cls.load(documents.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Ledger":
        return cls(spark.read.parquet(path))

    def judged(self, policy: Policy = STANDARD_POLICY) -> DataFrame:
        """Return the entries with the ``policy`` version and a ``kept`` flag added."""
        is_kept = policy.keeps(F.col("failure_bits"))
        return self.entries.withColumns(
            {"policy": F.lit(policy.version), "kept": is_kept}
        )

    def ablations(self, policy: Policy = STANDARD_POLICY) -> DataFrame:
        """Report the impact of each ``rule`` under a policy, using counts per distinct bitmask.

        ``failing`` counts the documents that fail the rule. ``regained`` and ``regained_words``
        count the additional documents and words kept if the rule were removed. ``lost_if_fatal``
        counts the currently kept documents that would be dropped if the rule were fatal.
        """
        failure_bits = F.col("failure_bits")
        bitmask_counts = self.entries.groupBy(failure_bits).agg(
            F.count("*").alias("documents"), F.sum("n_words").alias("words")
        )

        def sum_if(condition: Column, value_col: str = "documents") -> Column:
            return F.coalesce(F.sum(F.when(condition, F.col(value_col))), F.lit(0))

        def build_rule_stats(name: str) -> Column:
            fails_rule = failure_bits.bitwiseAND(rule_mask(name)) != 0
            is_regained = policy.keeps(
                failure_bits.bitwiseAND(~rule_mask(name))
            ) & ~policy.keeps(failure_bits)
            return F.struct(
                F.lit(name).alias("rule"),
                sum_if(fails_rule).alias("failing"),
                sum_if(is_regained).alias("regained"),
                sum_if(is_regained, "words").alias("regained_words"),
                sum_if(fails_rule & policy.keeps(failure_bits)).alias("lost_if_fatal"),
            )

        return bitmask_counts.agg(
            F.array(*map(build_rule_stats, RULES)).alias("all")
        ).select(F.inline("all"))


def drop_low_quality(
    documents: DataFrame, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Return the rows that pass the policy, preserving all columns regardless of name.

    See ``Ledger.record`` for edge cases. Duplicate rows are all kept or all dropped. Documents are
    passed through the ledger to avoid a join and its shuffle.
    """
    return (
        Ledger.record(documents, carry=True)
        .judged(policy)
        .where("kept")
        .select("row.*")
    )
