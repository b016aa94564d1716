"""Tests for row-level SQL expressions. The invalid dates and numbers are synthetic test data."""

import math
from datetime import date, datetime
from decimal import Decimal

import pytest

from plumbline.functions.dates import (
    iso_date,
    month_number,
    previous_full_years,
    us_date,
)
from plumbline.functions.draws import seeded_hash
from plumbline.functions.literals import is_in, literal, map_values
from plumbline.functions.numbers import (
    finite_or_null,
    log_scale_bin,
    safe_divide,
    right_closed_bin,
)
from plumbline.functions.text import (
    format_dollars,
    normalize_company_name,
    normalize_name,
    parse_int,
)
from tests.brute_force import md5_draw
from tests.compare import collect_rows
from tests.made_up import NBSP


@pytest.fixture
def check(table):
    """Return a helper asserting that an expression over column ``x`` maps each input to its expected value."""

    def assert_expression(
        expression: str, expected: dict, data_type: str = "string"
    ) -> None:
        results = (
            table([(value,) for value in expected], f"x {data_type}")
            .selectExpr(expression)
            .collect()
        )
        assert dict(zip(expected, (row[0] for row in results))) == expected

    return assert_expression


def test_literals_round_trip_through_sql_parser(spark):
    values = (
        None,
        True,
        "it's a \\ 'trap'\n",
        -(2**63),
        0.1 + 0.2,
        -math.inf,
        5e-324,
        Decimal("-1E-15"),
    )
    values += (date(2024, 2, 29), datetime(2024, 4, 10, 1, 2, 3))
    assert collect_rows(spark.range(1).selectExpr(*map(literal, values))) == [values]


def test_us_date_requires_valid_date_in_strict_format(check):
    invalid = [
        None,
        "",
        "02/30/2023",
        "13/1/2022",
        "1/2/23",
        "1/2/20231",
        " 1/2/2023",
        "1/2/2023\n",
        "1/1/0000",
    ]
    check(
        us_date("x"),
        {
            "2/29/2024": date(2024, 2, 29),
            "01/02/2023": date(2023, 1, 2),
            **dict.fromkeys(invalid),
        },
    )


def test_iso_date_requires_valid_date_in_strict_format(check):
    invalid = [
        None,
        "2023",
        "2023-02-29",
        "2023-1-2",
        "2023-01-02T00:00",
        "2023-01-02\n",
        "0000-01-01",
    ]
    check(iso_date("x"), {"2024-02-29": date(2024, 2, 29), **dict.fromkeys(invalid)})


def test_month_number_ignores_only_case_and_surrounding_spaces(check):
    check(
        month_number("x"),
        {"January": 1, " dECEMBER  ": 12, "Sept": None, f"May{NBSP}": None, None: None},
    )


def test_previous_full_years_end_before_the_current_year():
    assert previous_full_years(date(2024, 1, 1), 1) == (
        date(2023, 1, 1),
        date(2023, 12, 31),
    )
    assert previous_full_years(date(2024, 12, 31), 2) == (
        date(2022, 1, 1),
        date(2023, 12, 31),
    )


def test_parse_int_accepts_only_short_ascii_digit_strings(check):
    invalid = [None, " ", "3.0", "-4", "+4", "1234567890", "٣", "5\n", "\t5", "1 2"]
    check(
        parse_int("x"), {" 007 ": 7, "999999999": 999999999, **dict.fromkeys(invalid)}
    )


def test_normalizes_person_and_company_names(check):
    check(
        normalize_name("x"),
        {" åse  Ölm ": "ÅSE  ÖLM", f"a{NBSP}": f"A{NBSP}", None: None},
    )
    check(
        normalize_company_name("x"),
        {f"{NBSP}åse {NBSP} Ölm ": "ÅSE ÖLM", NBSP: "", "a\tb": "A\tB"},
    )


def test_format_dollars_uses_two_decimal_places(check):
    check(
        format_dollars("x"),
        {87819719.8: "$87819719.80", 0.004: "$0.00", None: None},
        "double",
    )


def test_value_mapping_and_membership(check):
    check(map_values("x", {"a": "b"}, otherwise="x"), {"a": "b", "c": "c", None: None})
    check(is_in("x", []), {"a": False})


def test_finite_or_null_replaces_nan_and_infinity(check):
    check(
        finite_or_null("x"),
        {
            -1e308: -1e308,
            0.0: 0.0,
            **dict.fromkeys([None, math.nan, math.inf, -math.inf]),
        },
        "double",
    )


def test_safe_divide_returns_null_for_zero_denominator(check):
    check(safe_divide("1", "x", 100), {4: 25.0, 0: None, None: None}, "bigint")


def test_bins_are_right_closed_and_include_lowest_edge(check):
    bins = {
        0.0: 0,
        10.0: 0,
        10.000001: 1,
        100.0: 9,
        **dict.fromkeys([-0.1, 100.1, math.nan, None]),
    }
    check(right_closed_bin("x", 0, 10, 10), bins, "double")


def test_log_scale_bins_are_monotonic_across_double_range(table):
    positive = [5e-324, 1e-300, 0.5, math.nextafter(1, 0), 1.0, 1.05, 1e9, 1.7e308]
    values = sorted([0.0, *positive, *(-value for value in positive)])
    bins = [
        row[0]
        for row in table([(x,) for x in values], "x double")
        .selectExpr(log_scale_bin("x"))
        .collect()
    ]
    assert bins == sorted(bins) and bins[-1] - bins[0] < 70_000


def test_seeded_hash_matches_md5_of_key_and_seed(check):
    check(seeded_hash("x", 92), {17: md5_draw(17), -3: md5_draw(-3)}, "bigint")
