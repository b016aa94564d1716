"""Tests for grouping, ordering, joins, merges and key constraints on tables with many partitions."""

import random
from datetime import date
from decimal import Decimal
from itertools import accumulate

import pytest
from pyspark.sql.functions import desc_nulls_last, spark_partition_id

from plumbline.operators.constraints import TableKeys, find_key_violations
from plumbline.operators.grouping import (
    aggregate,
    first_per_key,
    last_per_key,
    most_frequent,
    count_per_key_by_table,
)
from plumbline.operators.joins import LookupSpec, can_broadcast, lookup
from plumbline.operators.merging import find_new_rows, upsert, build_scd2_history
from plumbline.operators.ordering import (
    number_rows,
    rank_by_count,
    running_totals,
    top_ranks_per_group,
    top_rows,
)
from plumbline.studies.adaptations import adaptation_matches
from tests.compare import assert_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


def largest_task_share(df) -> float:
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_deduplication_keeps_whole_rows_including_nulls(table):
    df = table(
        [("a", 2, "x"), ("a", 1, None), (None, 4, "y"), (None, 3, "z")],
        "key string, line int, value string",
    )
    assert_rows(first_per_key(df, ["key"], "line"), [("a", 1, None), (None, 3, "z")])
    assert_rows(last_per_key(df, ["key"], "line"), [("a", 2, "x"), (None, 4, "y")])


def test_most_frequent_allows_null_but_prefers_non_null_on_ties(table):
    counts_df = table(
        [(1, None, 3), (1, "a", 2), (2, None, 2), (2, "b", 2), (2, "B", 2)],
        "key int, value string, n int",
    )
    assert_rows(
        aggregate(counts_df, ["key"], most_frequent("value", "n")),
        [(1, None), (2, "B")],
    )


def test_count_per_key_by_table_fills_missing_counts_with_zero(table):
    left_df, right_df, spine_df = (
        table([(key,) for key in keys], "key string") for keys in ("aab", "bc", "ad")
    )
    counts_df = count_per_key_by_table(
        {"on_left": left_df, "on_right": right_df}, spine_df
    )
    assert_rows(counts_df, [("a", 2, 0), ("b", 1, 1), ("c", 0, 1), ("d", 0, 0)])


def test_row_numbers_follow_sort_order_with_balanced_partitions(table):
    rng = random.Random(0)
    rows = [
        (rng.choice([None, 7, rng.randrange(-50, 50)]), line)
        for line in rng.sample(range(3000), 3000)
    ]
    numbered_df = number_rows(
        table(rows, "wait int, line int"),
        [desc_nulls_last("wait"), "line"],
        "place",
        after=10,
    )
    sorted_rows = sorted(rows, key=lambda row: (row[0] is None, -(row[0] or 0), row[1]))
    assert_rows(
        numbered_df,
        [(row_number, *row) for row_number, row in enumerate(sorted_rows, 11)],
    )
    assert largest_task_share(numbered_df) < 0.25


def test_running_totals_are_exact_with_balanced_partitions(table):
    amounts = [Decimal("0.1"), Decimal("1e-12"), Decimal(1)] * 200
    df = table(
        [(line, float(amount)) for line, amount in enumerate(amounts)][::-1],
        "line int, amount double",
    )
    cumulative_df, totals = running_totals(df, ["line"], {"total": "amount"})
    assert_rows(cumulative_df.select("line", "total"), enumerate(accumulate(amounts)))
    assert totals == {"total": sum(amounts)}
    assert largest_task_share(cumulative_df.filter("total > 0")) < 0.2


def test_ranking_leaves_gaps_and_includes_ties(table):
    counts_df = table(
        [("a", 5), ("b", 9), (None, 5), ("d", 1)], "name string, n bigint"
    )
    assert_rows(
        rank_by_count(counts_df, "n", "rank"),
        [("b", 9, 1), ("a", 5, 2), (None, 5, 2), ("d", 1, 4)],
    )
    assert_rows(
        top_ranks_per_group(counts_df, ["n > 0"], "n", "rank", 2),
        [("b", 9, 1), ("a", 5, 2), (None, 5, 2)],
    )


def test_top_rows_sorts_nulls_last(table):
    df = table([(1, None), (2, 0), (3, 4), (4, 4), (5, None)], "line int, n int")
    assert_rows(
        top_rows(df, "n", ["line"], 4), [(1, 3, 4), (2, 4, 4), (3, 2, 0), (4, 1, None)]
    )


@pytest.mark.parametrize("hot", ["7", "NULL"])
def test_lookup_salts_hot_key_without_dropping_or_duplicating_rows(spark, hot):
    df = spark.range(12_000).selectExpr(
        "id AS line", f"int(IF(id % 2 = 0, {hot}, id % 1001)) AS key"
    )
    names_df = spark.range(900).selectExpr("id AS key", "concat('name ', id) AS name")
    assert not can_broadcast(names_df)
    salted_df = lookup(df, LookupSpec.by(names_df, "key"), spread_by="line")
    unsalted_df = df.join(names_df, "key", "left")
    assert_rows(salted_df, unsalted_df.select("line", "key", "name").collect())
    assert largest_task_share(salted_df) < 0.3 < 0.5 < largest_task_share(unsalted_df)


@pytest.mark.parametrize(
    ("how", "lines"), [("inner", [1, 2]), ("left_semi", [1, 2]), ("left_anti", [3, 4])]
)
def test_lookup_joins_on_expressions_and_never_matches_null_keys(table, how, lines):
    df = table(
        [(1, "a", 1), (2, "A", 1), (3, "a", 2), (4, None, 1)],
        "line int, name string, n int",
    )
    lookup_spec = LookupSpec(
        table([("A", 1), (None, 1)], "upper string, n int"),
        {"upper": "upper(name)", "n": "n"},
    )
    assert_rows(
        lookup(df, lookup_spec, spread_by="line", how=how).select("line"),
        [(line,) for line in lines],
    )


def test_composite_keys_containing_null_are_treated_as_new(table):
    schema = "id int, a string, b string, n int"
    existing_df = table(
        [(1, "x", "y", 10), (2, "x", None, 20), (3, "kept", "y", 30)], schema
    )
    incoming_df = table(
        [(4, "x", "y", 1), (2, "x", None, 2), (6, "new", "y", 3)], schema
    )
    assert_rows(
        find_new_rows(incoming_df, existing_df, ["a", "b"], "id"),
        [(2, "x", None, 2), (6, "new", "y", 3)],
    )
    assert_rows(
        upsert(existing_df, incoming_df, ["a", "b"], {"n": "old.n + new.n"}, "id"),
        [
            (1, "x", "y", 11),
            (2, "x", None, 20),
            (3, "kept", "y", 30),
            (2, "x", None, 2),
            (6, "new", "y", 3),
        ],
    )


def test_upsert_avoids_skew_on_repeated_partially_null_key(table):
    """Include one fully non-null key; otherwise Spark detects that nothing can match and skips the shuffle."""
    rows = [(i, "x", None if i else "y") for i in range(4000)]
    df = table(rows, "id int, a string, b string").repartition(2)
    assert largest_task_share(upsert(df, df, ["a", "b"], {}, "id")) < 0.2


def test_scd2_starts_new_version_only_when_value_changes(table):
    days = [date(2023, month, 1) for month in range(1, 6)]
    snapshots_df = table(
        zip("kkkkk", days, [None, None, 1, 1, None]), "key string, day date, n int"
    )
    assert_rows(
        build_scd2_history(snapshots_df, ["key"], "day", "n"),
        [
            ("k", 1, None, days[0], days[2], False),
            ("k", 2, 1, days[2], days[4], False),
            ("k", 3, None, days[4], None, True),
        ],
    )


def test_all_key_violation_types_are_counted(table):
    tables = {
        "owner": table(
            [(1, "a"), (1, "a"), (1, None), (2, None), (None, "b")],
            "id int, name string",
        ),
        "sale": table(
            [(1, 2), (9, None), (9, 8), (None, None)], "buyer bigint, seller bigint"
        ),
    }
    keys = {
        "owner": TableKeys("id", ("name",)),
        "sale": TableKeys(foreign={"buyer": "owner", "seller": "owner"}),
    }
    assert_rows(
        find_key_violations(tables, keys),
        [
            ("owner", "null_id", "id", 1),
            ("owner", "duplicate_id", "id", 1),
            ("owner", "duplicate_key", "name", 1),
            ("sale", "orphan", "buyer", 2),
            ("sale", "orphan", "seller", 1),
        ],
    )


def test_adaptations_match_on_consecutive_whole_words(table):
    games = [
        ("Oak 2", "Oak"),
        ("Red Fox", "None"),
        ("Red Fox", None),
        ("Été", None),
        ("Ete", None),
        ("x", "!!"),
        (None, None),
    ]
    films = [
        ("The OAK: Part 2, oak", date(2001, 1, 1)),
        *[("Oak", None)] * 2,
        ("Oaken fox red", date(1990, 1, 1)),
        (None, None),
    ]
    matches_df = adaptation_matches(
        table(games * 2, "title string, game_series string"),
        table(films, "title string, rel_date date"),
        table([("red-FOX, L'ÉTÉ",), ("Red big Fox",), ("!!",)], "title string"),
    )
    outcomes = [
        (3, 0, date(2001, 1, 1), "Yes"),
        *[(0, 1, None, "Rumored")] * 3,
        *[(0, 0, None, "No")] * 3,
    ]
    assert_rows(matches_df, [game + outcome for game, outcome in zip(games, outcomes)])
