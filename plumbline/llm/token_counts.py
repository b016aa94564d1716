"""Count WordPiece tokens in linear time without materializing them (Song et al., 2021).

Greedy WordPiece tokenization matches the longest initial piece of a word, then the longest continuation piece, and so
on. Here a vocabulary trie consumes each character once. On a mismatch, a failure link leads to the node for the suffix
that remains after the greedily matched pieces are popped. Each node stores the number of popped pieces.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Callable, Iterable
from functools import partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from plumbline.llm.texts import (
    WIDE_SLICE_BYTES,
    decode_utf8,
    dictionary_encode_words,
    memoize_by_word,
    segment_sums,
    make_text_udf,
)

WORD_START, CONTINUATION, NOWHERE = 0, 1, -1
COUNT_COLUMNS = ("n_words", "n_tokens", "n_unknown")


class Vocabulary(NamedTuple):
    """Word-initial and continuation pieces, without their prefix markers."""

    initial: frozenset[str]
    continuing: frozenset[str]


def read_vocabulary(path: str) -> Vocabulary:
    """Read a SentencePiece ``.model``, a ``tokenizers`` WordPiece ``.json``, or a text file with one piece per line.

    SentencePiece marks word-initial pieces. Its single-character pieces may also start a word, so only words with an
    out-of-vocabulary character are unknown. The other formats prefix continuation pieces, usually with ``##``.
    """
    if path.endswith(".model"):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        reserved_checks = (model.is_control, model.is_unknown, model.is_byte)
        pieces = [
            model.id_to_piece(id_)
            for id_ in range(len(model))
            if not any(check(id_) for check in reserved_checks)
        ]
        continuing = frozenset(piece for piece in pieces if "▁" not in piece)
        initial = {piece[1:] for piece in pieces if piece.rfind("▁") == 0}
        return Vocabulary(
            frozenset(
                initial - {""} | {piece for piece in continuing if len(piece) == 1}
            ),
            continuing,
        )
    content = Path(path).read_text(encoding="utf-8")
    if not path.endswith(".json"):
        return build_wordpiece_vocabulary(content.split())
    model = json.loads(content)["model"]
    if model["type"] != "WordPiece":
        raise ValueError(f"{path} holds a {model['type']} model, not word pieces.")
    return build_wordpiece_vocabulary(
        model["vocab"], model["continuing_subword_prefix"]
    )


def build_wordpiece_vocabulary(pieces: Iterable[str], prefix: str = "##") -> Vocabulary:
    """Build a vocabulary from ``pieces``, treating those that start with ``prefix`` as continuation pieces."""
    initial = frozenset(pieces) - {""}
    return Vocabulary(
        initial,
        frozenset(piece[len(prefix) :] for piece in initial if piece.startswith(prefix))
        - {""},
    )


class WordPieceAutomaton:
    """Tries of initial and continuation pieces, with a failure link and a count of popped pieces for each node."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.children: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {
            self._insert(WORD_START, piece) for piece in vocabulary.initial
        }
        terminal_nodes |= {
            self._insert(CONTINUATION, piece) for piece in vocabulary.continuing
        }
        self.failure, self.popped = [NOWHERE] * len(self.children), [0] * len(
            self.children
        )
        queue = deque([WORD_START, CONTINUATION])
        while queue:
            parent = queue.popleft()
            for character, node in self.children[parent].items():
                if node in terminal_nodes:
                    self.failure[node], self.popped[node] = CONTINUATION, 1
                else:
                    self.failure[node], self.popped[node] = self._read(
                        self.failure[parent], self.popped[parent], character
                    )
                queue.append(node)

    def count(self, word: str) -> int:
        """Return the number of pieces in the greedy tokenization of ``word``, or 0 if it cannot be tokenized."""
        node, piece_count = self._read(WORD_START, 0, word)
        while node not in (CONTINUATION, NOWHERE):
            node, piece_count = self.failure[node], piece_count + self.popped[node]
        return piece_count if node == CONTINUATION else 0

    def _insert(self, node: int, piece: str) -> int:
        for character in piece:
            node = self.children[node].setdefault(character, len(self.children))
            if node == len(self.children):
                self.children.append({})
        return node

    def _read(self, node: int, piece_count: int, characters: str) -> tuple[int, int]:
        children = self.children
        failure = self.failure
        popped = self.popped
        for character in characters:
            while node != NOWHERE and character not in children[node]:
                node, piece_count = failure[node], piece_count + popped[node]
            if node == NOWHERE:
                break
            node = children[node][character]
        return node, piece_count


def count_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, ``n_words``, ``n_tokens`` and ``n_unknown`` for every row, including duplicate ids and texts.

    Words are split on ASCII whitespace and have no length limit. A word that cannot be tokenized counts as one
    unknown token. All counts are zero for null or empty text.
    Long texts are not truncated, other columns are ignored, and empty input produces no rows.
    """
    schema = ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    count_udf = make_text_udf(
        partial(_make_token_counter, WordPieceAutomaton(vocabulary)),
        schema,
        WIDE_SLICE_BYTES,
    )
    return docs.select(id_col, count_udf(text_col).alias("counts")).select(
        id_col, "counts.*"
    )


def _make_token_counter(
    automaton: WordPieceAutomaton,
) -> Callable[[pa.Array], pa.Array]:
    count_pieces = memoize_by_word(
        lambda words: pa.array(
            map(automaton.count, np.asarray(decode_utf8(words))), pa.int32()
        )
    )

    def count_batch(texts: pa.Array) -> pa.Array:
        words = dictionary_encode_words(texts)
        piece_counts = count_pieces(words.distinct).to_numpy()[words.codes]
        n_known = segment_sums(piece_counts, words.offsets)
        n_unknown = segment_sums(piece_counts == 0, words.offsets)
        return pa.StructArray.from_arrays(
            [np.diff(words.offsets), n_known + n_unknown, n_unknown], COUNT_COLUMNS
        )

    return count_batch
