"""Heuristic quality rules, with results stored as text metrics and a failure bitmask.

Metrics are computed once per text. A policy is just a mask over the failure bits, so stored results show which
documents any policy version keeps, and how many each rule removes, without rescanning the texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, inline, lit, struct

from plumbline.llm.text_measures import MEASURES, measure
from plumbline.llm.texts import make_text_udf

# Failure condition for each rule. A rule's position determines its bit in stored results, so add new rules at the end.
RULES: Mapping[str, str] = {
    "too_few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "odd_word_length": "word_chars NOT BETWEEN 2 * n_words AND 15 * n_words",
    "few_alphabetic_words": "100 * n_alphabetic_words < 70 * n_words",
    "shouting": "100 * n_upper_words > 50 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "some_repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "some_repeated_phrases": "100 * n_repeat_words > 25 * n_words",
    "too_many_words": "n_words > 100000",
}
RULE_BITS: Mapping[str, int] = {
    name: 1 << position for position, name in enumerate(RULES)
}


@dataclass(frozen=True)
class Policy:
    """A named set of rules. A document is kept if it passes all of them."""

    version: str
    rules: tuple[str, ...]

    def __post_init__(self) -> None:
        if unknown := set(self.rules) - RULES.keys():
            raise ValueError(f"Unknown rules: {sorted(unknown)}")

    @property
    def mask(self) -> int:
        """The bitmask of this policy's rules."""
        return sum(RULE_BITS[name] for name in set(self.rules))

    def keeps(self, failures_col: str = "failures") -> Column:
        """Return a predicate that is true when ``failures_col`` has none of this policy's bits set."""
        return col(failures_col).bitwiseAND(self.mask) == 0


BASE_POLICY = Policy("v1", ("too_few_words", "repeated_phrases"))
STANDARD_POLICY = Policy(
    "v2",
    (
        *BASE_POLICY.rules,
        "many_symbols",
        "odd_word_length",
        "few_alphabetic_words",
        "shouting",
        "repeated_lines",
    ),
)
STRICT_POLICY = Policy(
    "v3",
    (
        *STANDARD_POLICY.rules,
        "some_repeated_lines",
        "some_repeated_phrases",
        "too_many_words",
    ),
)
POLICIES = (BASE_POLICY, STANDARD_POLICY, STRICT_POLICY)


def evaluate_rules(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return the id, all ``MEASURES`` and the ``failures`` bitmask for every input row, including duplicates.

    A null or empty text has zero for every metric and fails only ``too_few_words``.
    Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    return _with_rule_failures(docs, col(id_col), text_col).withColumnRenamed(
        "entry", id_col
    )


def filter_by_policy(
    docs: DataFrame, policy: Policy = STANDARD_POLICY, *, text_col: str = "text"
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``policy``, preserving all columns. Uses one scan and no shuffle."""
    return (
        _with_rule_failures(docs, struct("*"), text_col)
        .filter(policy.keeps())
        .select("entry.*")
    )


def compute_ablations(
    results_df: DataFrame, policies: Iterable[Policy] = POLICIES
) -> DataFrame:
    """For each rule in each policy, count what the rule rejects and what removing it would recover.

    The rule results are first aggregated to one row per combination of failures. Empty input returns no rows.
    """
    failure_counts_df = results_df.groupBy("failures").agg(
        count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    policy_rules = [
        struct(
            lit(policy.version),
            lit(rule),
            lit(policy.mask).cast("long"),
            lit(RULE_BITS[rule]).cast("long"),
        )
        for policy in policies
        for rule in policy.rules
    ]
    exploded_df = failure_counts_df.select(
        "*", inline(array(*policy_rules)).alias("policy", "rule", "mask", "bit")
    )
    return exploded_df.groupBy("policy", "rule").agg(
        expr("sum(IF(failures & mask = 0, docs, 0)) AS kept_docs"),
        expr("sum(IF(failures & bit != 0, docs, 0)) AS failing_docs"),
        expr("sum(IF(failures & mask = bit, docs, 0)) AS regained_docs"),
        expr("sum(IF(failures & mask = bit, words, 0)) AS regained_words"),
        expr(
            "bit_or(IF(failures & bit != 0, failures & mask & ~bit, 0)) AS overlapping_bits"
        ),
    )


def _with_rule_failures(docs: DataFrame, payload: Column, text_col: str) -> DataFrame:
    metrics_udf = make_text_udf(
        lambda: measure, ", ".join(f"{name} long" for name in MEASURES)
    )
    metrics_df = docs.select(
        payload.alias("entry"), metrics_udf(text_col).alias("measures")
    ).select("entry", "measures.*")
    failures_expr = " | ".join(
        f"IF({condition}, {RULE_BITS[name]}L, 0L)" for name, condition in RULES.items()
    )
    return metrics_df.withColumn("failures", expr(failures_expr))
