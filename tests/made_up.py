"""Small raw tables covering edge cases. All names, addresses and invalid values are synthetic test data."""

from __future__ import annotations

import csv
import math
import random
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plumbline.functions.dates import MONTH_NAMES
from plumbline.sources.tables import SCHEMAS, to_ddl

Rows = list[dict]

NBSP = "\N{NO-BREAK SPACE}"
NULL_AND_NON_FINITE = [None, math.nan, math.inf, -math.inf]
OWNERS = [
    "Ana Ölm",
    "ANA ÖLM",
    " ana ölm ",
    f"Ana{NBSP}Ölm",
    "Bo",
    "bo\t",
    "O'Neil",
    "𝒜gent",
    "ｚ",
    " ",
    "x" * 2001,
    None,
]
ADDRESSES = [
    "1 Elm St",
    "1 elm st",
    "2 Oak Ln",
    "3 Fir Way",
    "4 Ash Ct",
    "5 Yew Rd",
    None,
]
PARCELS = ["001", "002", "01", None]
FIRMS = ["Acme", "acme", "Bolt & Co", "Crane", "Dune", "Échelle", None]
KINDS = [
    "Building Permit",
    "Mechanical Permit",
    "Fire Permit",
    "Demolition Permit",
    "Sign Permit",
    None,
    None,
]
REVIEW_TYPES = [
    "Commercial",
    "Commercial",
    "commercial",
    "Residential 1/2",
    "Residential 3 or more",
    "Other",
    None,
]
STATUSES = ["Closed", "Closed", "closed", "Issued", None]
DISTRICTS = ["1", " 2 ", "02", "  ", "3.0", "-4", "1234567890", "٣", "5\n", None]
NEIGHBORHOODS = ["North", "north", "South", "East", "West", None]
FREE_TEXT = [
    'a, "b"',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf",
    "  padded  ",
    "#1",
    "null",
    "é" * 501,
    None,
]
INVALID_DATES = [
    None,
    "pending",
    "02/30/2023",
    "2023-02-29",
    "1/2/23",
    "2023-1-2",
    " 1/2/2023",
    "1/2/2023\n",
    "2023-01-02 ",
]
PUBLISHERS = [
    "Zed Games",
    "ZED  games",
    f"Zed{NBSP}Games ",
    "Åse Soft",
    "åse soft",
    "A / B",
    " ",
    NBSP,
    None,
]
MONTHS = [*MONTH_NAMES, "Sept", " July ", "JUNE", None]


def write_parquet(path: Path, table_name: str, rows: Rows) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(to_ddl(SCHEMAS[table_name])))
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(folder: Path, tables: dict[str, Rows]) -> str:
    """Write each table as a folder of three Parquet files so that its rows are split across multiple tasks."""
    for name, rows in tables.items():
        for part in range(3):
            write_parquet(
                folder / f"{name}.parquet" / f"{part}.parquet", name, rows[part::3]
            )
    return str(folder)


def write_csv(
    path: Path, columns: Iterable[str], rows: Iterable[Iterable], line_end: str = "\n"
) -> None:
    with path.open("w", encoding="utf-8", newline="") as file:
        writer = csv.writer(file, lineterminator=line_end)
        writer.writerow(columns)
        writer.writerows(rows)


def write_csv_exports(
    folder: Path, tables: dict[str, Rows], line_end: str = "\n"
) -> str:
    """Write each table as ``<table>.csv`` into a new folder."""
    folder.mkdir()
    for name, rows in tables.items():
        write_csv(
            folder / f"{name}.csv",
            SCHEMAS[name],
            (map(row.get, SCHEMAS[name]) for row in rows),
            line_end,
        )
    return str(folder)


def make_edge_case_tables(seed: int) -> dict[str, Rows]:
    """Generate all ten tables with nulls, ties, duplicates, spelling variants and one hot key each."""
    rng = random.Random(seed)
    months = [
        (year, month)
        for year in (2018, 2022, 2023, 2024, 2025, None)
        for month in rng.choices(MONTHS, k=14)
    ]
    rename_events = [
        {
            "change_id": change_id,
            "changed_at": datetime(2024, 5, rng.randint(1, 3)),
            **_random_row(
                rng,
                owner_name=OWNERS,
                address=ADDRESSES,
                parcel_number=PARCELS,
                new_name=OWNERS,
            ),
        }
        for change_id in range(700)
    ]
    return {
        "permit_applications": _assign_row_numbers(
            rng, _add_duplicates(rng, [_random_permit(rng) for _ in range(450)])
        ),
        "planning_applications": _assign_row_numbers(
            rng, _add_duplicates(rng, [_random_plan(rng) for _ in range(200)])
        ),
        "applicant_renames": _add_duplicates(rng, rename_events),
        "housing_months": [
            {
                "report_year": year,
                "month_name": month,
                "num_homes_sold": 7,
                **_random_row(
                    rng,
                    homes_for_sale=[10, 25, 31, None],
                    median_sale_price=[Decimal("1.10"), Decimal(9), None],
                ),
            }
            for year, month in months
        ],
        "workforce_months": [
            {
                "report_year": year,
                "month_name": month,
                **_random_row(rng, total_workforce=[2**31 - 1, 5, 8, None]),
            }
            for year, month in months
        ],
        "stock_returns": _add_duplicates(rng, _random_returns(rng)),
        "card_transactions": _assign_row_numbers(
            rng, _random_transactions(rng), "txn_id"
        ),
        "game_films": _assign_row_numbers(
            rng, _add_duplicates(rng, [_random_film(rng) for _ in range(160)])
        ),
        "top_games": [
            _random_row(
                rng,
                title=[*"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "𝒜", "ｚ", None],
                units_sold=[10, 20, None],
                rel_month=MONTHS,
                game_publisher=[*PUBLISHERS, "Games Only"],
                movie_status=["Yes", "No", None],
            )
            for _ in range(70)
        ],
        "upcoming_adaptations": [
            _random_row(
                rng,
                title=FREE_TEXT,
                adaptation_format=["Film", "film", "TV Series", None],
                distributor=PUBLISHERS,
            )
            for _ in range(40)
        ],
    }


def _random_row(rng: random.Random, **choices: list) -> dict:
    return {name: rng.choice(values) for name, values in choices.items()}


def _add_duplicates(rng: random.Random, rows: Rows) -> Rows:
    rows = rows + rng.choices(rows, k=len(rows) // 10)
    return rng.sample(rows, len(rows))


def _assign_row_numbers(rng: random.Random, rows: Rows, key: str = "line_no") -> Rows:
    row_numbers = rng.sample(range(-20, 2 * len(rows)), len(rows))
    return [{**row, key: row_number} for row, row_number in zip(rows, row_numbers)]


def _random_date_string(rng: random.Random, *date_formats: str) -> str | None:
    if rng.random() < 0.12:
        return rng.choice(INVALID_DATES)
    year = rng.choice([2018, 2021, 2022, 2022, 2023, 2023, 2023, 2023, 2024, 2025])
    day = date(year, rng.choice([1, 1, 2, 7, 12]), 1) - timedelta(
        days=rng.choice([0, 0, 1, 9])
    )
    return rng.choice(date_formats).format(day=day)


def _random_filing(rng: random.Random) -> dict:
    return _random_row(
        rng,
        file_date=[
            date(2022, 6, 10),
            date(2023, 4, 10),
            date(2023, 5, 10),
            date(2024, 4, 10),
        ],
        commissioner_district=DISTRICTS,
        mainstreet_district=["Old Town", None, None],
        neighborhood=NEIGHBORHOODS,
        application_status=STATUSES,
    )


def _random_permit(rng: random.Random) -> dict:
    row = _random_filing(rng) | _random_row(
        rng,
        permit_number=[
            *(f"P{number}" for number in range(250)),
            *[None, "𝒜", "ｚ"] * 8,
        ],
        application_type=KINDS,
        plan_review_type=REVIEW_TYPES,
        project_name=FREE_TEXT,
        permit_address=ADDRESSES,
        parcel_number=PARCELS,
        property_owner_name=OWNERS,
        square_footage=[1.5, *NULL_AND_NON_FINITE],
        contractor_name=[*FIRMS, *[f"Small {rng.randrange(50)}"] * 4],
        contractor_address=ADDRESSES[-3:],
        estimated_cost=[-1.0, 1e21, 0.1 + 0.2, None],
    )
    if rng.random() < 1 / 3:
        row |= {
            "property_owner_name": "Bo",
            "permit_address": "2 Oak Ln",
            "contractor_name": "Crane",
        }
    date_formats = ("{day:%m/%d/%Y}", "{day.month}/{day.day}/{day.year}")
    return row | {
        name: _random_date_string(rng, *date_formats)
        for name in ("processed_date", "issue_permit_date")
    }


def _random_plan(rng: random.Random) -> dict:
    dates = {
        name: _random_date_string(rng, "{day}")
        for name in ("application_date", "approval_date", "last_action_date")
    }
    return (
        _random_filing(rng)
        | dates
        | _random_row(
            rng,
            application_number=[*(f"A{number}" for number in range(120)), *[None] * 8],
            applicant=[*OWNERS, "Agent Only", "Agent Only"],
            address=[*ADDRESSES, "9 Plan Only"],
            parcel_id=[*PARCELS, "009"],
            application_description=FREE_TEXT,
        )
    )


def _random_returns(rng: random.Random) -> Rows:
    def generate_noise(count: int) -> list:
        edge_values = [0.0, -0.0, *NULL_AND_NON_FINITE]
        return [
            rng.choice(edge_values) if rng.random() < 0.1 else rng.gauss(0, 0.02)
            for _ in range(count)
        ]

    series = {
        "LONG": (date(2018, 3, 1), 1, generate_noise(500)),
        "FALLS": (date(2018, 11, 1), 1, [-0.01] * 130),
        "SWINGS": (date(2018, 11, 1), 1, [0.01, -0.01] * 65),
        "SPARSE": (date(1965, 1, 1), 400, generate_noise(60)),
        "EARLY": (date(2016, 1, 1), 1, generate_noise(20)),
        "LATE": (date(2020, 2, 1), 3, generate_noise(40)),
        "SHORT": (date(2018, 12, 31), 1, generate_noise(3)),
        "ONE": (date(2019, 1, 1), 1, [0.5]),
        "RUINED": (date(2019, 1, 1), 1, [0.1] * 8 + [-1.0, 0.1]),
    }
    return [
        dict(
            zip(
                SCHEMAS["stock_returns"],
                (ticker, day := start + timedelta(step * n), day.year, value),
            )
        )
        for ticker, (start, step, values) in series.items()
        for n, value in enumerate(values)
    ]


def _random_transactions(rng: random.Random) -> Rows:
    rows = []
    for _ in range(400):
        label = rng.choice([0, 0, 0, 0, 0, 1, 1, 1, 2, None])
        row = {
            f"v{number}": rng.gauss(label == 1 and number % 3 - 0.5, 1)
            for number in range(1, 29)
        }
        row |= {
            name: rng.choice(NULL_AND_NON_FINITE) for name in row if rng.random() < 0.02
        }
        constant_where_v7_set = (
            {"v6": 0.3, "v7": rng.random()} if rng.random() < 0.5 else {"v7": None}
        )
        row |= {
            "v1": 0.1,
            "v3": None,
            "v5": 1e4 + rng.random(),
            **constant_where_v7_set,
        }
        rows.append(row | {"amount": rng.lognormvariate(3, 2), "fraud_class": label})
    hot_key_row = rows[0] | dict.fromkeys(("v4", "v11", "v2", "v19", "v27"), 0.25)
    return rows + [
        hot_key_row | {"fraud_class": rng.choice([0, 1])} for _ in range(200)
    ]


def _random_film(rng: random.Random) -> dict:
    return _random_row(
        rng,
        title=FREE_TEXT,
        rel_date=[*(date(1990 + 4 * step, 5, 1) for step in range(8)), None],
        rel_month=MONTHS,
        world_gross=[*[float(rng.randrange(10**9))] * 16, *NULL_AND_NON_FINITE],
        critic_score=[
            *[float(rng.randrange(1, 30))] * 16,
            0.0,
            10.0,
            10.5,
            90.0,
            100.0,
            101.0,
            -1.0,
            *NULL_AND_NON_FINITE,
        ],
        panel_score=[33.3, 33.3, None],
        distributor=PUBLISHERS,
        game_publisher=PUBLISHERS,
    )
