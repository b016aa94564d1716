"""Tests for reading CSV exports and for the table store. The malformed files are synthetic test data."""

import gzip
import json
import re
from datetime import date
from decimal import Decimal

import pytest

from plumbline.sources import layouts
from plumbline.sources import store as store_module
from plumbline.sources.csv_files import (
    MissingColumnsError,
    read_csv,
    read_export,
    snake_case,
)
from plumbline.sources.store import TableStore
from plumbline.sources.tables import SCHEMAS
from tests.compare import (
    assert_rows,
    executed_plan,
    collect_rows,
    measure_rows_read,
    measure_rows_shuffled,
)
from tests.made_up import (
    FREE_TEXT,
    NULL_AND_NON_FINITE,
    make_edge_case_tables,
    write_csv,
    write_csv_exports,
)

ID_TEXT_SCHEMA = {"id": "int", "free_text": "string"}


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_round_trip_preserves_values(spark, tmp_path, line_end):
    texts = [*FREE_TEXT, "007", '"', '""', '\\"', ",", " ", "\r", "\n", "a\n\nb", "𝒜"]
    rows = [
        (number, date(1990, 1, 2), Decimal("0.10"), text)
        for text in texts
        for number in [0.1 + 0.2, *NULL_AND_NON_FINITE]
    ]
    rows.append((None,) * 4)
    schema = {
        "number": "double",
        "day": "date",
        "price": "decimal(18,2)",
        "text": "string",
    }
    write_csv(tmp_path / "a.csv", schema, rows, line_end)
    assert_rows(read_csv(spark, str(tmp_path), schema), rows)


def test_columns_are_resolved_by_header_in_any_order(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        '\N{BYTE ORDER MARK}Free Text,Cost ($ p.a.),ID\r\n x ,9,1\r\n"",9,2'.encode()
    )
    assert_rows(
        read_csv(spark, str(tmp_path / "a.csv"), ID_TEXT_SCHEMA),
        [(1, " x "), (2, None)],
    )


def test_reads_compressed_files_in_subdirectories(spark, tmp_path):
    (tmp_path / "2024").mkdir()
    (tmp_path / "2024" / "a.csv.gz").write_bytes(gzip.compress(b"id,free_text\n1,a\n"))
    (tmp_path / "b.csv").write_text("id,free_text\n2,b\n")
    assert_rows(read_csv(spark, str(tmp_path), ID_TEXT_SCHEMA), [(1, "a"), (2, "b")])


def test_layout_maps_export_to_target_schema(spark, tmp_path):
    export_dir = tmp_path / "prices.csv"
    export_dir.mkdir()
    (export_dir / "BBB.B.csv").write_text("Date,Return\n2020-01-03,0.5\n2020-01-02,\n")
    (export_dir / "AAA.csv").write_text("Date,Return\n2020-01-02,-1\n")
    layout = {
        "gain": "Return",
        "line": {"from": "position"},
        "ticker": {"from": "file_name"},
        "year": {"value": 2020},
    }
    (tmp_path / "prices.csv.layout.json").write_text(json.dumps(layout))
    schema = {
        "line": "bigint",
        "ticker": "string",
        "date": "date",
        "year": "int",
        "gain": "double",
    }
    df = read_csv(spark, str(export_dir), schema)
    assert dict(df.dtypes) == schema
    assert collect_rows(df) == [
        (1, "AAA", date(2020, 1, 2), 2020, -1.0),
        (2, "BBB.B", date(2020, 1, 3), 2020, 0.5),
        (3, "BBB.B", date(2020, 1, 2), 2020, None),
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_single_file_without_free_text_is_read_in_parallel(spark, tmp_path, line_end):
    name = "card_transactions"
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 40_000)
    rows = make_edge_case_tables(seed=1)[name]
    df = read_export(
        session, write_csv_exports(tmp_path / "exports", {name: rows}, line_end), name
    )
    assert df.selectExpr("spark_partition_id()").distinct().count() >= 5
    assert_rows(df, [tuple(map(row.get, SCHEMAS[name])) for row in rows])


def session_with_split_size(spark, split_bytes: int):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    return session


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_values_and_positions_are_preserved_across_split_boundaries(
    spark, tmp_path, line_end
):
    multi_split_text = '\n1,looks like a record\n\n"\n' * 30
    texts = [
        *FREE_TEXT,
        "007",
        '"',
        '""',
        '\\"',
        ",",
        " ",
        "\r",
        "\n",
        "\n" * 400,
        "𝒜\uffff\0z",
        multi_split_text,
    ]
    files = {"a.csv": texts, "b.csv": [], "c.csv": texts[::-1]}
    for name, file_texts in files.items():
        write_csv(tmp_path / name, ID_TEXT_SCHEMA, enumerate(file_texts), line_end)
    with (tmp_path / "c.csv").open("a", newline="") as file:
        file.write(f"{line_end}99,after an empty line and before no line end")
    schema = {"place": "bigint", **ID_TEXT_SCHEMA}
    layout = {"place": {"from": "position"}}
    df = read_csv(
        session_with_split_size(spark, 150), str(tmp_path), schema, layout=layout
    )
    records = [
        *enumerate(texts),
        *enumerate(texts[::-1]),
        (99, "after an empty line and before no line end"),
    ]
    assert_rows(df, [(position, *record) for position, record in enumerate(records, 1)])


def test_single_file_with_free_text_is_read_in_parallel_with_minimal_shuffle(
    spark, tmp_path
):
    name = "permit_applications"
    rows = make_edge_case_tables(seed=1)["permit_applications"]
    df = read_export(
        session_with_split_size(spark, 20_000),
        write_csv_exports(tmp_path / "exports", {name: rows}),
        name,
    )
    assert df.selectExpr("spark_partition_id()").distinct().count() >= 8
    expected = [tuple(map(row.get, SCHEMAS[name])) for row in rows]
    assert (
        measure_rows_shuffled(spark, lambda: assert_rows(df, expected)) < len(rows) / 10
    )


@pytest.mark.parametrize(
    ("second_file", "error"),
    [
        ('id,free_text\n1,"a\n2,b\n', "ends inside a quoted field"),
        ("free_text,id\n3,4\n", "header does not conform"),
        ("id,free_text\n3\n", "MALFORMED_RECORD"),
        ('id,free_text\n3,5" pipe\n4,6" pipe\n', "quote in a field that is not quoted"),
    ],
)
def test_split_reader_raises_on_malformed_file(spark, tmp_path, second_file, error):
    (tmp_path / "a.csv").write_text("id,free_text\n" + "1,1\n" * 20)
    (tmp_path / "b.csv").write_text(second_file)
    with pytest.raises(Exception, match=error):
        read_csv(
            spark,
            str(tmp_path),
            {"place": "bigint"},
            layout={"place": {"from": "position"}},
        ).collect()


def test_headers_are_converted_to_snake_case():
    headers = ["Permit Number", "Parcel ID", "RelDate", " V27 ", "line_no"]
    assert list(map(snake_case, headers)) == [
        "permit_number",
        "parcel_id",
        "rel_date",
        "v27",
        "line_no",
    ]


@pytest.mark.parametrize("content", ["id,other\n1,a\n", ""])
def test_read_csv_raises_on_missing_column(spark, tmp_path, content):
    (tmp_path / "a.csv").write_text(content)
    with pytest.raises(MissingColumnsError, match="free_text"):
        read_csv(spark, str(tmp_path), ID_TEXT_SCHEMA)


@pytest.mark.parametrize(
    ("second_file", "error"),
    [
        ("free_text,id\n3,4\n", "header does not conform"),
        ("id,free_text\nthree,c\n", "Column id holds a value that is no int: three"),
        ("id,free_text\n3\n", "MALFORMED_CSV_RECORD"),
    ],
)
def test_read_csv_raises_on_schema_mismatch(spark, tmp_path, second_file, error):
    (tmp_path / "a.csv").write_text("id,free_text\n1,1\n2,2\n3,3\n")
    (tmp_path / "b.csv").write_text(second_file)
    with pytest.raises(Exception, match=error):
        read_csv(spark, str(tmp_path), ID_TEXT_SCHEMA).collect()


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"))


def test_draft_is_invisible_to_readers_until_published(spark, store):
    first = store.draft()
    first.replace_all({"a": spark.range(1), "b": lambda: spark.range(2)})
    assert store.latest().names == []
    first.publish(load="first")
    second = store.draft()
    second.replace("a", second.read("a").selectExpr("id + 10 AS id"))
    second.append("b", spark.range(5, 6))
    assert [collect_rows(store.latest().read(name)) for name in "ab"] == [
        [(0,)],
        [(0,), (1,)],
    ]
    second.publish()
    assert [collect_rows(store.latest().read(name)) for name in "ab"] == [
        [(10,)],
        [(0,), (1,), (5,)],
    ]
    assert store.latest().notes == {"load": "first"}
    assert store.superseded_folders() == first.folders("a")


def test_draft_from_empty_drops_existing_tables(spark, store):
    first = store.draft()
    first.replace("a", spark.range(1))
    first.publish(load="first")
    latest = store.draft(from_empty=True).publish()
    assert (latest.version, latest.notes, latest.get("a")) == (2, {}, None)
    with pytest.raises(LookupError, match="no published table a"):
        latest.read("a")


def test_upsert_raises_on_schema_mismatch(spark, store):
    draft = store.draft()
    draft.replace("a", spark.range(1))
    with pytest.raises(ValueError, match="cannot take rows"):
        draft.upsert("a", spark.range(1).selectExpr("id", "1 AS extra"), ["id"])


def test_publish_raises_on_concurrent_write_conflict(store):
    first, second = store.draft(), store.draft()
    first.publish(writer=1)
    with pytest.raises(FileExistsError, match="Another writer"):
        second.publish(writer=2)
    assert store.latest().notes == {"writer": 1}


def test_upsert_keeps_latest_row_per_key_across_compaction(table, store, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_CHANGE_FOLDERS", 2)
    expected = {}
    for changes in [
        {1: "a", 2: "b", 3: "c"},
        {2: None, 4: "d"},
        {2: "e", 1: "f"},
        {},
        {4: None},
    ]:
        draft = store.draft()
        draft.upsert(
            "t",
            table(
                [(value, key) for key, value in changes.items()],
                "value string, key int",
            ),
            ["key"],
        )
        snapshot = draft.publish()
        expected |= changes
        assert_rows(
            snapshot.read("t"), [(value, key) for key, value in expected.items()]
        )
        assert len(snapshot.folders("t")) <= 3


def test_upsert_sums_signed_deltas_across_compaction(table, store, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_CHANGE_FOLDERS", 2)
    draft = store.draft()
    aggregations = {"name": "min(name)", "total": "sum(total)"}
    for changes in [
        [(1, "a", 5), (2, "b", 1)],
        [(2, None, -1), (3, "c", 1)],
        [(1, None, 2)],
        [(3, None, 4)],
    ]:
        draft.upsert(
            "t",
            table(changes, "key int, name string, total long"),
            ["key"],
            aggregations,
        )
    assert_rows(draft.read("t"), [(1, "a", 7), (2, "b", 0), (3, "c", 5)])


def test_small_upserts_avoid_full_table_rewrite_and_scan(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_CHANGE_FOLDERS", 3)
    draft = store.draft()
    draft.upsert(
        "t",
        spark.range(200_000, numPartitions=1).selectExpr("id", "0 AS edit"),
        ["id"],
        scope=["id"],
    )
    [base_folder] = draft.folders("t")
    for revision in range(1, 7):
        draft.upsert(
            "t",
            spark.range(revision, revision + 2).selectExpr("id", f"{revision} AS edit"),
            ["id"],
        )
    assert draft.folders("t")[0] == base_folder and len(draft.folders("t")) <= 4
    expected = [(key, min(key, 6) if key < 8 else 0) for key in range(20)]
    assert (
        measure_rows_read(
            spark, lambda: assert_rows(draft.probe("t", spark.range(20)), expected)
        )
        < 25_000
    )


def test_probe_prunes_partitions_and_pages_when_keys_exceed_filter_limit(
    spark, store, monkeypatch
):
    monkeypatch.setattr(layouts, "MAX_PAGED_SCOPES", 10)
    monkeypatch.setattr(layouts, "BUCKET_BYTES", 1000)
    draft = store.draft()
    draft.replace("t", spark.range(200_000), scope=["id"])
    rows_read = measure_rows_read(
        spark, lambda: assert_rows(draft.probe("t", spark.range(60)), zip(range(60)))
    )
    assert rows_read <= 60 * (layouts.PAGE_ROWS + 1)
    assert re.search(
        r"PartitionFilters: \[[^]]*_bucket#\d+ = \d",
        executed_plan(draft.probe("t", spark.range(1))),
    )


def test_probe_with_large_key_batch_shuffles_only_matching_rows(
    spark, store, as_if_large, monkeypatch
):
    draft = store.draft()
    for revision, row_count in enumerate([200_000, 50_000, 1_000]):
        draft.upsert(
            "t",
            spark.range(row_count).selectExpr("id", f"{revision} AS edit"),
            ["id"],
            scope=["id"],
        )
    keys_df = spark.range(0, 200_000, 100)
    expected = [(key, (key < 50_000) + (key < 1_000)) for key in range(0, 200_000, 100)]
    assert (
        measure_rows_shuffled(
            spark, lambda: assert_rows(draft.probe("t", keys_df), expected)
        )
        < 20_000
    )
    monkeypatch.setattr(store_module, "MAX_BROADCAST_SCOPES", 1_999)
    assert draft.probe("t", keys_df).count() == 200_000
