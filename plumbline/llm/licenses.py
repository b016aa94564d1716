"""License detection: select candidates by winnowed fingerprints, then score each with a banded alignment.

Texts and templates are normalized to lowercase letters and digits, so line breaks, comment markers and punctuation
are ignored. Winnowing (Schleimer, Wilkerson and Aiken, 2003) guarantees a common fingerprint for any shared run of
``NGRAM_SIZE + WINNOW_WINDOW - 1`` letters. The template index is small and is shipped to every task, so a scan needs
no shuffle.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from functools import cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from plumbline.llm.alignment import Alignment, align
from plumbline.llm.hashing import ngram_hashes, minimizers
from plumbline.llm.license_templates import TEMPLATES, Template
from plumbline.llm.texts import (
    change_mask,
    flatten_binary,
    lengths_to_offsets,
    find_true_runs,
    make_text_udf,
)

NGRAM_SIZE = 10
WINNOW_WINDOW = 7
MIN_COVERAGE = 0.6
# Fraction of a template's fingerprints that a candidate must match, scaled by the requested coverage.
MIN_FINGERPRINT_RATIO = 0.25
# Number of word insertions or deletions allowed beyond the diagonals with fingerprint hits. Shorter templates use a
# smaller margin so that the band does not include the next occurrence of the template.
BAND_MARGIN = 8
SCAN_SLICE_BYTES = 1 << 17
MATCH_TYPE = pa.struct(
    {
        "license": pa.string(),
        "form": pa.string(),
        "coverage": pa.float64(),
        "start": pa.int64(),
        "stop": pa.int64(),
    }
)
# UTF-8 sequences for Latin-1 symbols (e.g. the no-break space) and general punctuation (e.g. curly quotes).
MULTIBYTE_PUNCTUATION = re.compile(rb"\xc2[\x80-\xbf]|\xe2[\x80\x81][\x80-\xbf]")
# A single license in an SPDX expression, with its preceding colon or operator.
SPDX_ID = rb"[A-Za-z0-9](?:[A-Za-z0-9.-]*[A-Za-z0-9])?\+?"
SPDX_TERM = re.compile(
    rb"[ \t)]*(?:(:)|(?i:\b(?:AND|OR)\b))[ \t(]*(%s(?: +WITH +%s)?)"
    % (SPDX_ID, SPDX_ID)
)
NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()


class WinnowedText(NamedTuple):
    """A text's word boundaries, its fingerprints, and the index of the word in which each fingerprint starts."""

    starts: np.ndarray
    stops: np.ndarray
    fingerprints: np.ndarray
    word: np.ndarray


class IndexedTemplate(NamedTuple):
    """A template with its word ids, required words and phrases, and fingerprint count."""

    template: Template
    words: tuple[int, ...]
    is_key: tuple[bool, ...]
    key_phrases: tuple[bytes, ...]
    fingerprints: int


class LicenseIndex:
    """An inverted index from fingerprints to templates and word positions.

    Fingerprints that repeat within a template are excluded because their position is ambiguous.
    """

    def __init__(self, templates: Sequence[Template], min_coverage: float) -> None:
        self.entries: list[IndexedTemplate] = []
        self.vocabulary: dict[bytes, int] = {}
        self.min_coverage = min_coverage
        postings = defaultdict(list)
        for template_idx, template in enumerate(templates):
            parts = [
                _normalize_text(part.encode()).split()
                for part in re.split("[{}]", template.text)
            ]
            flagged_words = [
                (word, part_idx % 2 == 1)
                for part_idx, part in enumerate(parts)
                for word in part
            ]
            winnowed = _winnow(
                b" ".join(word for word, _ in flagged_words), np.array([0])
            )
            counts = Counter(fingerprints := winnowed.fingerprints.tolist())
            unique = [
                pair
                for pair in zip(fingerprints, winnowed.word.tolist())
                if counts[pair[0]] == 1
            ]
            if not unique:
                raise ValueError(
                    f"A template needs at least {NGRAM_SIZE + WINNOW_WINDOW - 1} letters: {template.text!r}"
                )
            for fingerprint, word_idx in unique:
                postings[fingerprint].append((template_idx, word_idx))
            encoded = (
                (self.vocabulary.setdefault(word, len(self.vocabulary)), is_key)
                for word, is_key in flagged_words
            )
            self.entries.append(
                IndexedTemplate(
                    template,
                    *zip(*encoded),
                    tuple(map(_join_phrase, parts[1::2])),
                    len(unique),
                )
            )
        self.fingerprints = pd.Index(list(postings), dtype=np.uint64)
        self.postings = list(postings.values())

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return a list of ``MATCH_TYPE`` structs for each binary text."""
        data, offsets = flatten_binary(texts)
        normalized = _normalize_text(data.tobytes())
        winnowed = _winnow(normalized, offsets)
        posting_indices = self.fingerprints.get_indexer(winnowed.fingerprints)
        word_indices = winnowed.word[posting_indices >= 0]
        posting_indices = posting_indices[posting_indices >= 0]
        word_offsets = np.searchsorted(winnowed.starts, offsets)
        results: list[list[tuple]] = [[] for _ in range(len(texts))]
        for text_idx, (low, high) in enumerate(
            pairwise(np.searchsorted(word_indices, word_offsets).tolist())
        ):
            if low == high:
                continue
            first_word, (begin, end) = (
                word_offsets[text_idx],
                offsets[text_idx : text_idx + 2],
            )
            hits = zip(
                (word_indices[low:high] - first_word).tolist(),
                posting_indices[low:high].tolist(),
            )
            for entry, match in _select_non_overlapping(
                self._matches(normalized[begin:end], hits)
            ):
                span = (
                    winnowed.starts[first_word + match.start] - begin,
                    winnowed.stops[first_word + match.stop - 1] - begin,
                )
                form, coverage = entry.template.form, match.matched / len(entry.words)
                licenses = (
                    _parse_spdx_expression(data[begin:end], *span)
                    if form == "tag"
                    else [(entry.template.license, *span)]
                )
                results[text_idx] += [
                    (license_id, form, coverage, *byte_span)
                    for license_id, *byte_span in licenses
                ]
            if results[text_idx]:
                code_point_offsets = lengths_to_offsets(data[begin:end] & 0xC0 != 0x80)
                results[text_idx] = [
                    (*match[:3], *code_point_offsets[list(match[3:])])
                    for match in results[text_idx]
                ]
        return pa.array(results, pa.list_(MATCH_TYPE))

    def coded(self, words: Sequence[bytes]) -> np.ndarray:
        """Map words to their template vocabulary ids. All out-of-vocabulary words share one id."""
        return np.array(
            [self.vocabulary.get(word, len(self.vocabulary)) for word in words], int
        )

    def accepts(
        self, entry: IndexedTemplate, match: Alignment, words: Sequence[bytes]
    ) -> bool:
        """Return whether an alignment meets the coverage threshold and contains every key phrase intact."""
        is_covered = match.key_matches == sum(
            entry.is_key
        ) and match.matched >= self.min_coverage * len(entry.words)
        return is_covered and all(
            phrase in _join_phrase(words[match.start : match.stop])
            for phrase in entry.key_phrases
        )

    def _matches(
        self, normalized: bytes, hits: Iterator[tuple[int, int]]
    ) -> Iterator[tuple[IndexedTemplate, Alignment]]:
        """Align the candidates whose key phrases all occur in the text, and yield the accepted matches."""
        if not (candidates := list(self._candidates(hits))):
            return
        words = normalized.split()
        full_text = _join_phrase(words)
        get_word_ids = cache(lambda: self.coded(words))
        contains_phrase = cache(lambda phrase: phrase in full_text)
        for entry, band in candidates:
            if all(map(contains_phrase, entry.key_phrases)):
                if self.accepts(
                    entry,
                    match := align(entry.words, entry.is_key, get_word_ids(), band),
                    words,
                ):
                    yield entry, match

    def _candidates(
        self, hits: Iterator[tuple[int, int]]
    ) -> Iterator[tuple[IndexedTemplate, range]]:
        """Yield a template and an alignment band for each cluster of nearby diagonals with enough hits."""
        diagonals_by_template = defaultdict(list)
        for word_idx, posting_idx in hits:
            for template_idx, template_word_idx in self.postings[posting_idx]:
                diagonals_by_template[template_idx].append(word_idx - template_word_idx)
        for template_idx, diagonals in sorted(diagonals_by_template.items()):
            entry = self.entries[template_idx]
            min_hits = MIN_FINGERPRINT_RATIO * self.min_coverage * entry.fingerprints
            margin = min(BAND_MARGIN, len(entry.words) - 1)
            if len(diagonals) >= min_hits:
                for low, high in _find_dense_diagonal_ranges(
                    diagonals, len(entry.words) // 3 + 1, min_hits
                ):
                    yield entry, range(low - margin, high + margin + 1)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = MIN_COVERAGE,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id and the license ``matches``, in text order, for every input row, including duplicates.

    Each match has a ``license``, the template's ``form``, its ``coverage`` (the fraction of template words matched in
    order) and a span from ``start`` to ``stop`` in code points. Overlapping matches are resolved by highest alignment
    score, then highest coverage, then earliest template. Null or empty texts have no matches.
    Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    if not 0 < min_coverage <= 1:
        raise ValueError("min_coverage must be above 0 and at most 1.")
    index = LicenseIndex(templates, min_coverage)
    return_type = "array<struct<license: string, form: string, coverage: double, start: long, stop: long>>"
    return docs.select(
        col(id_col),
        make_text_udf(lambda: index.scan, return_type, SCAN_SLICE_BYTES)(
            text_col
        ).alias("matches"),
    )


def _normalize_text(text: bytes) -> bytes:
    """Lowercase ``text`` and replace every byte that is not part of a letter or digit with a space."""
    return MULTIBYTE_PUNCTUATION.sub(
        lambda match: b" " * len(match[0]), text
    ).translate(NORMALIZATION_TABLE)


def _winnow(normalized: bytes, offsets: np.ndarray) -> WinnowedText:
    starts, stops = find_true_runs(np.frombuffer(normalized, np.uint8) != 0x20, offsets)
    hashes = ngram_hashes(
        np.frombuffer(normalized.translate(None, b" "), np.uint8), NGRAM_SIZE
    )
    positions = minimizers(hashes, WINNOW_WINDOW)
    positions = positions[change_mask(positions)]
    return WinnowedText(
        starts,
        stops,
        hashes[positions],
        np.repeat(np.arange(len(starts)), stops - starts)[positions],
    )


def _join_phrase(words: Sequence[bytes]) -> bytes:
    return b" ".join([b"", *words, b""])


def _find_dense_diagonal_ranges(
    diagonals: Sequence[int], max_span: int, min_hits: float
) -> Iterator[tuple[int, int]]:
    """Return the bounds of each cluster of diagonals that spans at most ``max_span`` and has at least ``min_hits`` hits.

    Repeated phrases in a long text cause spurious hits, so diagonals with less than 1% of ``min_hits`` are ignored.
    """
    hit_counts, clusters = Counter(diagonals), []
    for diagonal in sorted(
        diagonal for diagonal, count in hit_counts.items() if count >= min_hits / 100
    ):
        if not clusters or diagonal > clusters[-1][0] + max_span:
            clusters.append([])
        clusters[-1].append(diagonal)
    return (
        (cluster[0], cluster[-1])
        for cluster in clusters
        if sum(map(hit_counts.get, cluster)) >= min_hits
    )


def _parse_spdx_expression(
    text: np.ndarray, start: int, stop: int
) -> Iterator[tuple[str, int, int]]:
    """Yield each license following an SPDX tag, verbatim, with its span. The first span includes the tag."""
    is_first = True
    while (term := SPDX_TERM.match(text.data, stop)) and bool(term[1]) == is_first:
        yield term[2].decode(), start if is_first else term.start(2), term.end()
        is_first, stop = False, term.end()


def _select_non_overlapping(
    matches: Iterator[tuple[IndexedTemplate, Alignment]],
) -> list[tuple[IndexedTemplate, Alignment]]:
    selected, covered_positions = [], set()
    for entry, match in sorted(
        matches,
        key=lambda pair: (-pair[1].score, -pair[1].matched / len(pair[0].words)),
    ):
        if covered_positions.isdisjoint(range(match.start, match.stop)):
            covered_positions.update(range(match.start, match.stop))
            selected.append((entry, match))
    return sorted(selected, key=lambda pair: pair[1].start)
