"""Tests for license scanning, using notices embedded in synthetic text and a full alignment as the reference."""

import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from plumbline.llm import license_templates, queries
from plumbline.llm.alignment import EDIT_PENALTY, MATCH_SCORE, align
from plumbline.llm.license_templates import TEMPLATES, Template
from plumbline.llm.licenses import MIN_COVERAGE, LicenseIndex, scan_licenses
from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_binary_array,
    hypothesis_settings,
    generate_text,
)

LICENSE_INDEX = LicenseIndex(TEMPLATES, MIN_COVERAGE)
SPDX_TAG = "SPDX-License-Identifier:"
TEXT_TEMPLATES = [template for template in TEMPLATES if template.form != "tag"]


def find_license_matches(text: str) -> list[tuple[str, float, str]]:
    matches = LICENSE_INDEX.scan(
        to_binary_array(["é before", text, "after"])
    ).to_pylist()[1]
    return [
        (match["license"], match["coverage"], text[match["start"] : match["stop"]])
        for match in matches
    ]


@hypothesis_settings
@given(st.text("abc", max_size=12), st.text("abc", max_size=20))
def test_wide_band_score_matches_full_alignment(template, words):
    scores = {}
    for row, expected in enumerate(template):
        for column, word in enumerate(words):
            diagonal = scores.get((row - 1, column - 1), 0) + (
                MATCH_SCORE if word == expected else -EDIT_PENALTY
            )
            gap = (
                max(scores.get((row - 1, column), 0), scores.get((row, column - 1), 0))
                - EDIT_PENALTY
            )
            scores[row, column] = max(0, diagonal, gap)
    alignment = align(
        template.encode(),
        [False] * len(template),
        np.array(list(words.encode())),
        range(-12, 21),
    )
    assert alignment.score == max(scores.values(), default=0)


def test_each_template_matches_its_license_with_full_coverage():
    for seed, template in enumerate(TEXT_TEMPLATES):
        license_text = re.sub(r"[{}]|\A\W+|\W+\Z", "", template.text)
        assert find_license_matches(
            f"{generate_text(seed, 30)} {license_text}. {generate_text(0, 9)}"
        ) == [(template.license, 1.0, license_text)]


def test_edited_license_in_code_comment_matches_with_lower_coverage():
    words = license_templates.MIT.replace('"Software"', "“Software”").split()
    edited = " ".join(
        [
            *words[:20],
            "some",
            "added",
            "words",
            *words[20:60],
            *words[70:100],
            "changed",
            *words[101:],
        ]
    )
    ((license_id, coverage, span),) = find_license_matches(
        f"int main;\n/* {edited.replace(', ', ',\n * ')} */"
    )
    assert license_id == "MIT" and 0.9 < coverage < 0.95
    assert span.startswith("Permission") and span.endswith("THE SOFTWARE")


def brute_force_best_license(words: list[bytes]) -> str | None:
    """Return the best-scoring license without fingerprints or banding, skipping only templates that cannot match."""
    accepted = [(0, None)]
    for entry in LICENSE_INDEX.entries:
        if MIN_COVERAGE * len(entry.words) <= len(words) and set(
            b"".join(entry.key_phrases).split()
        ) <= set(words):
            match = align(
                entry.words,
                entry.is_key,
                LICENSE_INDEX.coded(words),
                range(-len(entry.words), len(words)),
            )
            accepted += [(match.score, entry.template.license)] * LICENSE_INDEX.accepts(
                entry, match, words
            )
    return max(accepted)[1]


def test_scan_recall_against_brute_force_on_edited_texts():
    rng, hits = random.Random(3), []
    for seed, template in enumerate(
        candidate for candidate in TEXT_TEMPLATES if len(candidate.text) < 12_000
    ):
        words = re.findall(b"[a-z]+", generate_text(seed, 20).encode())
        for word in re.findall(b"[a-z0-9]+", template.text.lower().encode()):
            edits = [
                [word],
                [],
                [b"changed"],
                [word, b"added"],
                [word, b"two", b"more"],
            ]
            words += rng.choices(edits, [45, 2, 1, 1, 1])[0]
        if expected := brute_force_best_license(words):
            hits.append(
                expected
                in [
                    match[0]
                    for match in find_license_matches(b" ".join(words).decode())
                ]
            )
    assert len(hits) > 100 and np.mean(hits) >= 0.9


@pytest.mark.parametrize(
    ("text", "spans"),
    [
        (
            "Licensed under the terms of the MIT license.",
            {"MIT": "Licensed under the terms of the MIT license"},
        ),
        (f"é {SPDX_TAG} MIT-0.", {"MIT-0": f"{SPDX_TAG} MIT-0"}),
        (
            f"{SPDX_TAG}BSD-2-Clause-Patent\nOR not",
            {"BSD-2-Clause-Patent": f"{SPDX_TAG}BSD-2-Clause-Patent"},
        ),
        (
            f"/* {SPDX_TAG} (Apache-2.0 OR MIT) */",
            {"Apache-2.0": f"{SPDX_TAG} (Apache-2.0", "MIT": "MIT"},
        ),
        ("An SPDX-License-Identifier or a header", {}),
    ],
)
def test_notices_allow_extra_words_and_spdx_tags_match_full_ids(text, spans):
    assert find_license_matches(text) == [
        (license_id, 1.0, span) for license_id, span in spans.items()
    ]


def test_returns_one_match_per_notice():
    text = (
        "All rights reserved. " * 3
        + "Released under the MIT License; licensed under CC BY-NC-SA 4.0"
    )
    assert [match[0] for match in find_license_matches(text)] == [
        "LicenseRef-All-Rights-Reserved"
    ] * 3 + ["MIT", "CC-BY-NC-SA-4.0"]


@pytest.mark.parametrize(
    "text",
    [
        "Released under the Acme License.",
        "All rights were never reserved.",
        "mit der License",
        license_templates.MIT[:300],
    ],
)
def test_no_false_positives_on_similar_text(text):
    assert find_license_matches(text) == []


def test_matches_do_not_cross_document_boundaries():
    assert LICENSE_INDEX.scan(
        to_binary_array(["All rights", "reserved", ""])
    ).to_pylist() == [[], [], []]


def test_rejects_template_too_short_to_fingerprint():
    with pytest.raises(ValueError, match="at least 16 letters"):
        LicenseIndex([Template("X", "tag", "too short")], MIN_COVERAGE)


def test_edge_case_rows_have_no_license_matches(odd_docs, no_docs):
    assert_rows(scan_licenses(odd_docs), [(doc_id, []) for doc_id, _ in EDGE_CASE_ROWS])
    assert_rows(scan_licenses(no_docs), [])


def test_query_matches_substring_search_on_sample(spark, sample_folder, sample_texts):
    phrases = {
        "MIT": "MIT License",
        "Apache-2.0": "Apache License, Version 2.0",
        "GPL-3.0": "GNU General Public License, version 3",
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
    }
    rows = queries.license_matches(spark, sample_folder).collect()
    expected = {
        (doc_id, license_id)
        for doc_id, text in sample_texts.items()
        for license_id, phrase in phrases.items()
        if phrase in text
    }
    assert {row.doc_id for row in rows} == sample_texts.keys()
    assert (
        {(row.doc_id, row.license) for row in rows if row.license} == expected != set()
    )
    assert all(
        phrases[row.license] in sample_texts[row.doc_id][row.start : row.stop]
        for row in rows
        if row.license
    )
