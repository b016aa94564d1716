"""Tests for quality rule evaluation against a pure Python reference implementation."""

import re
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from plumbline.llm import quality_rules, queries
from plumbline.llm.quality_rules import (
    BASE_POLICY,
    RULE_BITS,
    POLICIES,
    STANDARD_POLICY,
    STRICT_POLICY,
    Policy,
)
from plumbline.llm.text_measures import MEASURES, measure
from tests.compare import assert_rows, executed_plan
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_binary_array,
    hypothesis_settings,
    generate_text,
)


def measured(text: str | None) -> dict[str, int]:
    words = re.findall(r"[^\x20\x09-\x0d]+", text or "")
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\r\x0b\x0c")]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_alphabetic_words": sum(any(map(str.isalpha, word)) for word in words),
        "n_upper_words": sum(map(str.isupper, words)),
        "n_repeat_words": len(
            {
                start + offset
                for start, trigram in enumerate(trigrams)
                if trigram_counts[trigram] > 1
                for offset in range(3)
            }
        ),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
    }


@hypothesis_settings
@given(
    st.lists(
        st.text("aaB é#\n\n\t\r\x0b\x1c\x00 🙂  ", max_size=60), min_size=1, max_size=5
    )
)
def test_metrics_match_python_reference(texts):
    assert measure(to_binary_array(texts)).to_pylist() == list(map(measured, texts))


def test_computes_metrics_for_invalid_utf8():
    # Synthetic input that is deliberately invalid UTF-8.
    assert measure(to_binary_array([b"ab\xff \xc3 OK"])).to_pylist()[0]["n_words"] == 3


def test_computes_metrics_for_every_edge_case_row(odd_docs, no_docs):
    expected = [(doc_id, *measured(text).values()) for doc_id, text in EDGE_CASE_ROWS]
    assert_rows(
        quality_rules.evaluate_rules(odd_docs).select("doc_id", *MEASURES), expected
    )
    assert_rows(
        quality_rules.compute_ablations(quality_rules.evaluate_rules(no_docs)), []
    )


def test_each_rule_failure_sets_its_own_bit(table):
    clean_text = generate_text(1, 200).replace("\n", " ")
    line = "\nRead more"
    cases = {
        "": clean_text,
        "too_few_words": generate_text(2, 49),
        "many_symbols": clean_text.replace(" ", "# ", 21),
        "shouting": clean_text.upper(),
        "few_alphabetic_words": f"{clean_text} {' '.join(map(str, range(100, 190)))}",
        "odd_word_length": " ".join(word * 4 for word in clean_text.split()),
        "some_repeated_lines": clean_text + line * 2,
    }
    rule_results = quality_rules.evaluate_rules(
        table(list(cases.items()), "doc_id string, text string")
    )
    assert_rows(
        rule_results.select("doc_id", "failures"),
        [(name, RULE_BITS.get(name, 0)) for name in cases],
    )


def test_filter_preserves_columns_and_computes_metrics_once(odd_docs):
    filtered_docs = quality_rules.filter_by_policy(odd_docs)
    assert filtered_docs.columns == odd_docs.columns
    assert Counter(row.doc_id for row in filtered_docs.collect()) == Counter(
        [6, 6, 7, 7, None, 9, 10, 11]
    )
    assert executed_plan(filtered_docs).count("ArrowEvalPython") == 1


def test_ablations_match_leave_one_rule_out_reference(table):
    rows = [((n * 2654435761 >> 7) & (n * 40503) & 1023, n) for n in range(300)]
    expected = []
    for policy in POLICIES:
        for rule in policy.rules:
            ablated_policy = Policy("lenient", tuple(set(policy.rules) - {rule}))
            failing_rows = [
                (bits, num_words) for bits, num_words in rows if bits & RULE_BITS[rule]
            ]
            recovered_word_counts = [
                num_words
                for bits, num_words in failing_rows
                if not bits & ablated_policy.mask
            ]
            overlap_mask = sum(
                bit
                for bit in RULE_BITS.values()
                if any(bits & bit & ablated_policy.mask for bits, _ in failing_rows)
            )
            num_kept = sum(not bits & policy.mask for bits, _ in rows)
            expected.append(
                (
                    policy.version,
                    rule,
                    num_kept,
                    len(failing_rows),
                    len(recovered_word_counts),
                    sum(recovered_word_counts),
                    overlap_mask,
                )
            )
    assert_rows(
        quality_rules.compute_ablations(table(rows, "failures long, n_words long")),
        expected,
    )


def test_stricter_policies_are_supersets_and_unknown_rules_are_rejected():
    assert (
        set(BASE_POLICY.rules) < set(STANDARD_POLICY.rules) < set(STRICT_POLICY.rules)
    )
    with pytest.raises(ValueError, match="no_such_rule"):
        Policy("v0", ("no_such_rule",))


def test_query_applies_base_rules_and_matches_labels(
    spark, sample_folder, sample_texts
):
    verdicts = {
        row.doc_id: row
        for row in queries.quality_rule_verdicts(spark, sample_folder).collect()
    }
    assert verdicts.keys() == sample_texts.keys()
    for doc_id, row in verdicts.items():
        expected_metrics = measured(sample_texts[doc_id])
        assert all(
            row[name] == value
            for name, value in expected_metrics.items()
            if name in row
        )
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert not (row.base_failed and row.kept)
    labels = queries.read_corpus_table(spark, sample_folder, "labels").collect()
    label_matches = [
        verdicts[row.doc_id].kept == row.quality
        for row in labels
        if not verdicts[row.doc_id].base_failed
    ]
    assert sum(label_matches) >= 0.99 * len(label_matches)
