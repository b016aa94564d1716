"""Tests for sharding against an in-memory sort of all documents."""

import zlib
from collections import Counter

import pyarrow.parquet as pq
import xxhash
from pyspark.sql.functions import col

from plumbline.llm import queries, splitters
from plumbline.llm.sharding import MAX_GROUP_FRACTION, ShardedDataset, write_shards
from tests.compare import assert_rows, executed_plan, collect_rows, measure_rows_read
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text

DOCS_SCHEMA = "doc_id long, text string"


def text_key(doc_id: int | None, text: str | None) -> int:
    return (xxhash.xxh64_intdigest((text or "").encode(), 42) + 2**63) % 2**64


def expected_shard_assignments(
    rows, num_shards: int, key=text_key, group_share: float = MAX_GROUP_FRACTION
) -> list[tuple]:
    """Return the expected (doc_id, text, size, shard, slot) for each document."""
    entries = [
        (
            key(*row),
            row[0] is not None,
            row[0] or 0,
            len((row[1] or "").encode()) + 1,
            row,
        )
        for row in rows
    ]
    total = sum(row[3] for row in entries)
    group_sizes = Counter()
    group_starts = {}
    row_counts = Counter()
    offset = 0
    for group, _, _, size, _ in entries:
        group_sizes[group] += size
    assignments = []
    for group, _, _, size, row in sorted(entries, key=lambda row: row[:3]):
        start = group_starts.setdefault(group, offset)
        extent = group_sizes[group]
        if extent * num_shards > group_share * total:
            start, extent = offset, size
        shard = (2 * start + extent) * num_shards // (2 * total)
        assignments.append((*row, size, shard, row_counts[shard]))
        row_counts[shard] += 1
        offset += size
    return assignments


def read_shard_assignments(dataset: ShardedDataset):
    return dataset.read().select(
        "document.doc_id", "document.text", "size", "shard", "slot"
    )


def test_assigns_slots_and_preserves_columns_for_edge_case_rows(odd_docs, tmp_path):
    dataset = write_shards(odd_docs, str(tmp_path / "shards"), 5)
    assert_rows(
        read_shard_assignments(dataset), expected_shard_assignments(EDGE_CASE_ROWS, 5)
    )
    assert_rows(dataset.read().select("document.*"), collect_rows(odd_docs))


def test_empty_input_produces_empty_dataset(no_docs, tmp_path):
    dataset = write_shards(no_docs, str(tmp_path / "shards"))
    assert (
        dataset.parts
        == collect_rows(dataset.read())
        == collect_rows(dataset.find(1))
        == []
    )
    assert dataset.damaged() == collect_rows(dataset.resume(0, 0)) == []


def test_splits_only_hot_keys_across_shards_despite_sparse_sampling(
    table, tmp_path, monkeypatch
):
    monkeypatch.setattr(splitters, "SAMPLES_PER_PIECE", 1)
    monkeypatch.setattr(splitters, "MAX_PIECES", 12)
    duplicates = [(i, generate_text(i % 150, 5 + i % 150 % 20)) for i in range(1500)]
    rows = (
        duplicates
        + [(1500 + i, generate_text(999, 12)) for i in range(800)]
        + [(None, None)] * 3000
    )
    rows += [(7, generate_text(998, 12))] * 800
    dataset = write_shards(
        table(rows, DOCS_SCHEMA), str(tmp_path / "shards"), 7, group_share=0.1
    )
    assert_rows(
        read_shard_assignments(dataset),
        expected := expected_shard_assignments(rows, 7, group_share=0.1),
    )
    shard_counts = Counter(text for text, _ in {(row[1], row[3]) for row in expected})
    assert {text for text, count in shard_counts.items() if count > 1} == {
        generate_text(999, 12),
        generate_text(998, 12),
    }
    assert max(part.rows for part in dataset.parts) < 2500
    shard_sizes = Counter()
    for part in dataset.parts:
        shard_sizes[part.shard] += part.size
    assert len(shard_sizes) == 7 and all(
        abs(7 * size / shard_sizes.total() - 1) <= 0.1 for size in shard_sizes.values()
    )


def test_files_are_sorted_by_slot_and_key_lookup_prunes_partitions(
    spark, table, tmp_path
):
    rows = [
        (doc_id, generate_text(3, 9))
        for doc_id in (None, -(2**63), *range(-50, 250), 2**63 - 1)
    ]
    write_shards(
        table(rows, DOCS_SCHEMA), str(tmp_path / "shards"), 3, key=col("doc_id")
    )
    files = sorted((tmp_path / "shards").glob("shard=*/part-*.parquet"))
    assert len(files) > 3
    assert [
        tuple(row.values())
        for file in files
        for row in pq.read_table(file)["document"].to_pylist()
    ] == rows
    dataset = ShardedDataset.open(spark, str(tmp_path / "shards"))
    for doc_id, shard, slot in [(None, 0, 0), (49, 1, 0), (2**63 - 1, 2, 100)]:
        matched_df = dataset.find(doc_id).select("document.doc_id", "shard", "slot")
        assert_rows(matched_df, [(doc_id, shard, slot)])
        assert "PartitionFilters: []" not in executed_plan(matched_df)


def test_resumes_from_any_slot_and_skips_consumed_files(spark, table, tmp_path):
    dataset = write_shards(
        table([(n, "a") for n in range(400)], DOCS_SCHEMA),
        str(tmp_path / "shards"),
        2,
        key=col("doc_id"),
    )
    last_file_start = 200 - dataset.parts[-1].rows
    for start_slot in (0, last_file_start - 1, last_file_start, 199, 200):
        remaining_df = dataset.resume(1, start_slot).select("document.doc_id", "slot")
        assert_rows(
            remaining_df, [(200 + slot, slot) for slot in range(start_slot, 200)]
        )
    assert (
        last_file_start > 0
        and measure_rows_read(spark, dataset.resume(1, last_file_start).collect)
        == 200 - last_file_start
    )


def test_detects_missing_and_duplicated_files(table, tmp_path):
    dataset = write_shards(
        table([(n, str(n)) for n in range(200)], DOCS_SCHEMA),
        str(tmp_path / "shards"),
        4,
    )
    assert dataset.damaged() == []
    file_to_delete, file_to_copy = (
        min(tmp_path.glob(f"shards/shard={shard}/part-*")) for shard in (1, 3)
    )
    file_to_delete.unlink()
    file_to_copy.with_name("part-copy.parquet").write_bytes(file_to_copy.read_bytes())
    assert dataset.damaged() == [1, 3]


def test_balanced_shards_query_matches_reference_on_sample(
    spark, sample_folder, sample_texts
):
    expected = [
        (doc_id, size, zlib.crc32((text or "").encode()), "bytes", shard, slot, None)
        for doc_id, text, size, shard, slot in expected_shard_assignments(
            sample_texts.items(), 16
        )
    ]
    assert_rows(queries.balanced_shards(spark, sample_folder), expected)
