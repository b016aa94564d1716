"""Tests for shuffling large tables as column blocks when writing them to buckets."""

import pytest

from plumbline.operators import buckets
from plumbline.sources.store import TableStore
from tests.compare import assert_rows, measure_bytes_shuffled, collect_rows


@pytest.mark.parametrize(
    "layout",
    [{"scope": ["owner"], "order": ["id"]}, {"scope": ["name"], "spread_by": "id"}],
)
def test_column_blocks_reduce_shuffle_bytes_and_preserve_rows(
    spark, tmp_path, monkeypatch, layout
):
    source_df = spark.range(0, 20_000, 1, 2).selectExpr(
        *(
            "id",
            "nullif(id % 50, 7) AS owner",
            "concat('Façade ', nullif(id, 9)) AS name",
            "id % 2 = 0 AS is_open",
        ),
        *(
            "array(1.5D, double('nan'), NULL)[int(id % 3)] AS cost",
            "date(NULL) AS day",
            "bigint(NULL) AS change_id",
        ),
        "TIMESTAMP_NTZ '2024-03-31 02:30:00.000001' AS valid_from",
    )
    tables = TableStore(spark, str(tmp_path)).draft()
    baseline_bytes = measure_bytes_shuffled(
        spark, lambda: tables.replace("plain", source_df, **layout)
    )
    monkeypatch.setattr(buckets, "MIN_SOURCE_BYTES", 0)
    assert (
        measure_bytes_shuffled(
            spark, lambda: tables.replace("packed", source_df, **layout)
        )
        < 0.6 * baseline_bytes
    )
    assert_rows(tables.read("packed"), collect_rows(source_df))
    lookup_df = source_df.filter("id IN (3, 4000)")
    assert_rows(
        tables.probe("packed", lookup_df),
        collect_rows(tables.probe("plain", lookup_df)),
    )
    assert (
        tables.get_bucketed("packed").join(source_df.select("name"), "name").count()
        == 19_999
    )
