"""Tests that tables are stored compactly regardless of layout."""

import pytest

from plumbline.sources.store import TableStore


@pytest.mark.parametrize("layout", [{}, {"scope": ["kind"], "order": ["id"]}])
def test_ascending_ids_and_permit_numbers_are_delta_encoded(spark, tmp_path, layout):
    source_df = spark.range(50_000).selectExpr(
        "id % 2 AS kind", "id", "concat('BP24-', 1000000 + id) AS number"
    )
    store = TableStore(spark, str(tmp_path))
    written_df = store.draft().replace("permits", source_df, **layout)
    assert store.files.size(store.root) < 4 * 50_000
    assert written_df.orderBy("id").collect() == source_df.collect()
