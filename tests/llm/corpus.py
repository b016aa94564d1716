"""Synthetic text data for the tests."""

from __future__ import annotations

import random

import pyarrow as pa
from hypothesis import settings

SYLLABLES = "ka lo mi ter an sol ve du ré ni ßa or ben ti".split()
COLLIDING_COLUMN_NAMES = (
    "id key_high key_low document spans kept rest start length ids piece offset fingerprint leader leads turn score "
    "label failures n_words entry measures matches counts host paths copies dotted.name"
).split()

hypothesis_settings = settings(
    max_examples=150, deadline=None, derandomize=True, database=None
)


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1])[0] for word in words
    ).strip()


def to_binary_array(texts) -> pa.Array:
    return pa.array(
        [text if isinstance(text, bytes) else (text or "").encode() for text in texts],
        pa.binary(),
    )


# Text fragments whose boundaries tend to expose tokenizer bugs.
EDGE_CASE_FRAGMENTS = [
    *" \n\t\xa0\u3000\x85\x1c'sdéΣ\u0301\u1c89\U00011db07².,!你🙂",
    *("  ", "'ll", "The", "aaa", "<|endoftext|>", "<|ENDOFTEXT|>", "<|"),
]
PASSAGE = generate_text(100, 60)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "One"),
    (5, "Two WORDS"),
    (6, generate_text(6, 120)),
    (6, generate_text(6, 120)),
    (7, generate_text(7, 90)),
    (7, generate_text(70, 90)),
    (None, generate_text(8, 80)),
    (None, None),
    (9, f"{generate_text(9, 70)} {PASSAGE}"),
    (10, f"{PASSAGE}\n{generate_text(10, 70)}"),
    (11, generate_text(11, 30_000)),
    (12, "buy now " * 400),
    (13, "a" * 5_000),
    (
        14,
        "Émile's ΟΔΟΣ İ 你好 世界 🙂 é \x00\x1c \x01 I'll  pay $12.50 <|endoftext|> x y\n\nsame\nsame\n",
    ),
    (-15, generate_text(6, 120).upper()),
]
