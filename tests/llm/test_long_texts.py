"""Very long texts without spaces are worked through in pieces: with the same results, and in bounded memory."""

import base64
import random
import subprocess
import sys
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from plumbline.llm import bpe, subwords, tokenizing
from plumbline.llm.hashing import MULTIPLIER
from plumbline.llm.queries import BYTE_TOKENIZER, PACKING_TOKENIZER
from plumbline.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_FRAGMENTS,
    to_binary_array,
    hypothesis_settings,
    generate_text,
)

SETTINGS = subwords.Hyperparameters(buckets=5000)


def read_tokenizer_json(name: str) -> str:
    return Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8")


KERNELS = {
    "packing": lambda: tokenizing.word_encoder(read_tokenizer_json(PACKING_TOKENIZER)),
    "bpe": lambda: bpe.ByteBpe(resolve_tokenizer_path(BYTE_TOKENIZER)).encoder(),
    "scoring": lambda: lambda texts: subwords.predict_proba(
        texts, np.ones((SETTINGS.buckets, 2)), SETTINGS
    ),
    "training": lambda: lambda texts: list(
        subwords.iter_bucket_counts(texts, SETTINGS)
    ),
}


def print_peak_megabytes(kernel: str) -> None:
    KERNELS[kernel]()(
        to_binary_array([base64.b64encode(random.Random(0).randbytes(7_500_000))])
    )
    status = dict(
        line.split(":")
        for line in Path("/proc/self/status").read_text().splitlines()
        if "VmHWM" in line
    )
    print(int(status["VmHWM"].split()[0]) // 1024)


@pytest.mark.skipif(sys.platform != "linux", reason="reads the peak memory from /proc")
def test_ten_megabytes_of_base64_stay_under_500_in_a_worker():
    script = f"import sys, {__name__} as tests; tests.print_peak_megabytes(sys.argv[1])"
    options = {"stdout": subprocess.PIPE, "cwd": Path(__file__).parents[2]}
    workers = {
        name: subprocess.Popen([sys.executable, "-c", script, name], **options)
        for name in KERNELS
    }
    peaks = {name: int(worker.communicate()[0]) for name, worker in workers.items()}
    assert max(peaks.values()) < 500, peaks


@pytest.mark.parametrize(
    ("kernel", "file"), [("packing", PACKING_TOKENIZER), ("bpe", BYTE_TOKENIZER)]
)
def test_the_smallest_pieces_get_the_ids_of_the_whole_text(monkeypatch, kernel, file):
    monkeypatch.setattr(tokenizing, "PIECE_BYTES", 1)
    in_pieces = KERNELS[kernel]()
    whole = tokenizing.text_encoder(read_tokenizer_json(file))

    @hypothesis_settings
    @given(
        st.lists(
            st.lists(
                st.sampled_from([*EDGE_CASE_FRAGMENTS, *"abXY019+/="]), max_size=30
            ).map("".join),
            min_size=1,
        )
    )
    def agree(texts):
        assert (
            in_pieces(to_binary_array(texts)).to_pylist()
            == whole(to_binary_array(texts)).to_pylist()
        )

    agree()


def bag_of(text: str) -> Counter:
    """The buckets of a text, hash by hash."""

    def mixed(value: int) -> int:
        value = (value ^ value >> 31) * MULTIPLIER % 2**64
        return value ^ value >> 29

    words, hashes = text.split(), []
    for codes in (list(map(ord, f" {word} ")) for word in words):
        hashes.append(
            sum(mixed(code | place << 32) for place, code in enumerate(codes[:-1]))
        )
        grams = (
            codes[at : at + length]
            for length in SETTINGS.gram_lengths
            for at in range(len(codes) - length + 1)
        )
        hashes += (
            sum(code * MULTIPLIER**power for power, code in enumerate(gram[::-1], 1))
            for gram in grams
        )
    marks = [subwords.END_OF_TEXT] + [
        subwords.REPEATED_WORD for a, b in zip(words, words[1:]) if a == b
    ]
    return Counter(
        marks
        + [
            ((mixed(value % 2**64) >> 32) * (SETTINGS.buckets - 2) >> 32) + 2
            for value in hashes
        ]
    )


@pytest.mark.parametrize(
    ("window", "long_text"), [(1, 10), (7, 10**6), (10**6, 10), (10**6, 10**6)]
)
def test_no_window_changes_the_hashes_or_the_score_of_a_text(
    monkeypatch, window, long_text
):
    monkeypatch.setattr(subwords, "WINDOW_CHARACTERS", window)
    monkeypatch.setattr(subwords, "TRAINING_SLICE_BYTES", long_text)
    texts = [
        generate_text(1, 40),
        "",
        "a a a 🙂",
        generate_text(2, 30).replace(" ", ""),
    ]
    expected = list(map(bag_of, texts))
    assert [
        dict(zip(*bag))
        for bag in subwords.iter_bucket_counts(to_binary_array(texts), SETTINGS)
    ] == expected
    logits = np.random.default_rng(0).normal(size=(SETTINGS.buckets, 2))
    means = np.array([logits[list(bag.elements())].mean(axis=0) for bag in expected])
    scores = subwords.predict_proba(to_binary_array(texts), logits, SETTINGS)[:, 1]
    assert np.allclose(scores, 1 / (1 + np.exp(means[:, 0] - means[:, 1])))
