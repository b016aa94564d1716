"""Tests for the conversation trie against a reference dictionary of all prefixes. All chat turns are synthetic."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import size, split

from plumbline.llm import queries
from plumbline.llm.conversation_paths import LABEL_BYTES
from plumbline.llm.parentheses import BalancedParentheses
from plumbline.llm.prefix_trie import build_trie
from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import hypothesis_settings, generate_text

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def build_expected_trie(
    conversations: dict[int, list[tuple[str, str]]],
    count_tokens=lambda text: len(text.encode()),
) -> list[tuple]:
    """Return one tuple per node: its column values, followed by the IDs of the conversations that end there."""
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    child_counts = Counter(prefix[:-1] for prefix in ids_by_prefix if prefix)
    leaf_counts = Counter()
    saved_tokens = Counter()
    for prefix, ids in ids_by_prefix.items():
        for depth in range(len(prefix) + 1):
            leaf_counts[prefix[:depth]] += not child_counts[prefix]
            saved_tokens[prefix[:depth]] += (
                (len(ids) - 1) * count_tokens(prefix[-1][1]) if prefix else 0
            )
    return [
        (
            *(ids[0], len(prefix), ids_by_prefix[prefix[:-1]][0] if prefix else None),
            *(
                len(ids),
                child_counts[prefix],
                leaf_counts[prefix],
                saved_tokens[prefix],
            ),
            [conv_id for conv_id in ids if len(conversations[conv_id]) == len(prefix)],
        )
        for prefix, ids in ids_by_prefix.items()
    ]


def assert_trie_matches(trie, expected: list[tuple]) -> None:
    assert_rows(trie.nodes, [node[:-1] for node in expected])
    ending_ids_by_node = defaultdict(list)
    for conv_id, depth, _, ids in sorted(collect_rows(trie.endings)):
        ending_ids_by_node[conv_id, depth] += ids
    assert ending_ids_by_node == {node[:2]: node[-1] for node in expected if node[-1]}


def make_turn_rows(conversations: dict[int, list[tuple]]) -> list[tuple]:
    rows = [
        (conv_id, 10 * n, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    return random.Random(0).sample(rows, len(rows))


def make_branching_conversations(count: int) -> dict[int, list[tuple[str, str]]]:
    """Generate conversations that each extend a prefix of an earlier one. About a third are identical."""
    rng = random.Random(count)
    conversations = [[("user", "hi"), ("bot", "héllo")] * 3]
    for _ in range(count - 1):
        prefix, num_new_turns = rng.choice(conversations)[
            : rng.randint(0, 14)
        ], rng.randint(0, 5)
        new_turns = [
            (rng.choice(["user", "bot"]), "é" * rng.randint(0, 2))
            for _ in range(num_new_turns)
        ]
        conversations.append(
            conversations[0] if rng.random() < 1 / 3 else prefix + new_turns
        )
    return dict(zip(rng.sample(range(-count, count), count), conversations))


@hypothesis_settings
@given(
    st.lists(
        st.integers(0, 40).map(lambda n: max(n - 30, 0) ** 2), min_size=1, max_size=300
    )
)
def test_parentheses_delimit_subtrees_and_count_leaves(depth_decrements):
    depths = [0]
    for decrement in depth_decrements[1:]:
        depths.append(max(depths[-1] + 1 - decrement, 0))
    tree = BalancedParentheses(np.array(depths))
    padded_depths = [*depths, 0]
    subtree_ends = [
        next(
            n for n in range(node + 1, len(padded_depths)) if padded_depths[n] <= depth
        )
        for node, depth in enumerate(depths)
    ]
    closes = tree.find_close(tree.opens)
    assert tree.rank(closes).tolist() == subtree_ends
    leaf_counts = [
        sum(subtree_ends[i] == i + 1 for i in range(node, end))
        for node, end in enumerate(subtree_ends)
    ]
    assert (tree.leaf_rank(closes) - tree.leaf_rank(tree.opens)).tolist() == leaf_counts


@pytest.mark.parametrize(
    ("segment_turns", "shard_bytes"), [(1024, 600), (3, 200), (1, 1 << 20)]
)
def test_trie_is_independent_of_shard_and_segment_size(
    table, as_if_large, segment_turns, shard_bytes
):
    conversations = make_branching_conversations(240)
    ids = table([(conv_id,) for conv_id in conversations], "conv_id long")
    trie = build_trie(
        table(make_turn_rows(conversations), TURNS_SCHEMA),
        ids,
        segment_turns=segment_turns,
        shard_bytes=shard_bytes,
    )
    assert_trie_matches(trie, build_expected_trie(conversations))
    assert (
        max(len(row.ends) for row in trie.endings.collect())
        <= shard_bytes // LABEL_BYTES + 1
    )


def test_handles_edge_case_turns(table):
    long_text = generate_text(1, 30_000)
    rows = [
        *[
            (1, None, None, None),
            (1, 0, "user", long_text),
            (2, 7, "", ""),
            (2, 8, "user", long_text),
            (2, 8, "user", long_text),
        ],
        *[
            (3, 0, "us", "er"),
            (4, 0, "user", None),
            (None, 0, "user", "nobody's"),
            (2**63 - 1, -1, "us", "er"),
        ],
    ]
    extra_columns = (
        "step",
        "serial",
        "label",
        "weight",
        "top",
        "path",
        "depth",
        "node",
        "place",
        "shard",
        "dotted.name",
    )
    turns = table(rows, TURNS_SCHEMA).selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in extra_columns)
    )
    conversations = {
        1: [("", ""), ("user", long_text)],
        2: [("", ""), ("user", long_text), ("user", long_text)],
        4: [("user", "")],
    }
    assert_trie_matches(
        build_trie(turns),
        build_expected_trie(
            conversations | dict.fromkeys((3, 2**63 - 1), [("us", "er")])
        ),
    )


def test_tied_turns_are_ordered_consistently_across_conversations(table):
    rows = [
        (1, 0, "user", "a b"),
        (1, 0, "bot", "c d"),
        (2, 5, "bot", "c d"),
        (2, 5, "user", "a b"),
    ]
    trie = build_trie(table(rows, TURNS_SCHEMA), tokens=size(split("text", " ")))
    assert_trie_matches(
        trie,
        build_expected_trie(
            dict.fromkeys((1, 2), [("user", "a b"), ("bot", "c d")]), lambda text: 2
        ),
    )


def test_empty_input_produces_no_root_node(table):
    assert_trie_matches(build_trie(table([], TURNS_SCHEMA)), [])


def test_query_matches_reference_trie_on_sample(spark, sample_folder):
    conversations = defaultdict(list)
    for conv_id, _, *turn in sorted(
        queries.read_corpus_table(spark, sample_folder, "conversations").collect()
    ):
        conversations[conv_id].append(tuple(turn))
    assert_rows(
        queries.conversation_prefixes(spark, sample_folder),
        [node[:-1] for node in build_expected_trie(conversations)],
    )
