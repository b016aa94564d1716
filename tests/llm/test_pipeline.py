"""Stage-by-stage tests for the corpus pipeline, using the sample data with injected edge cases."""

from collections import Counter

import pytest

import corpus_pipeline
from plumbline.llm.queries import read_corpus_table
from plumbline.session import scratch_table
from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS
from tests.llm.test_packing import count_valid_sequences


def test_each_stage_processes_previous_stage_output(spark, sample_folder, odd_docs):
    docs = read_corpus_table(spark, sample_folder, "documents").selectExpr(
        "doc_id + 100 AS doc_id", "text", "n_chars"
    )
    docs = docs.unionByName(odd_docs, allowMissingColumns=True)
    input_dtypes, stage_outputs = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = scratch_table(stage(spark, docs, sample_folder), name)
        stage_outputs.append(docs.collect())
    rule_filtered, classified, deduplicated, cleaned = (
        Counter((row.doc_id, row.text) for row in rows) for rows in stage_outputs[:4]
    )

    assert (
        deduplicated < classified <= rule_filtered
        and classified.total() >= 0.98 * rule_filtered.total() >= 750
    )
    assert (
        not {(1, None), (2, ""), (12, dict(EDGE_CASE_ROWS)[12])} & rule_filtered.keys()
    )
    assert len({text for _, text in deduplicated}) == deduplicated.total()
    window_counts = Counter(
        text[start : start + 200]
        for _, text in cleaned
        for start in range(len(text) - 199)
    )
    assert (
        max(window_counts.values()) == 1
        and (cleaned & deduplicated).total() > deduplicated.total() / 2
    )
    assert all(row.n_chars == len(row.text) for row in stage_outputs[3])
    assert Counter(row.doc_id for row in stage_outputs[4] if row.piece == 0) == Counter(
        doc_id for doc_id, _ in cleaned.elements()
    )
    assert (
        count_valid_sequences(stage_outputs[4], 2048)
        <= sum(row.length for row in stage_outputs[4]) / 2048 * 1.02
    )


def test_empty_corpus_produces_no_sequences(spark, sample_folder, tmp_path):
    for name in ("documents", "labels"):
        read_corpus_table(spark, sample_folder, name).filter("FALSE").write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.count() == 0 and {"doc_id", "sequence_id", "offset"} <= set(
        packed.columns
    )


def test_resume_skips_completed_stages_and_rejects_changed_input(
    spark, tmp_path, monkeypatch
):
    for name in ("documents", "labels"):
        spark.range(4).write.parquet(f"{tmp_path}/{name}.parquet")
    started_stages = []

    def keep_even(spark, docs, folder):
        started_stages.append("even")
        return docs.filter("id % 2 = 0")

    def fail_once(spark, docs, folder):
        started_stages.append("shifted")
        return docs.filter(
            f"assert_true(id < {len(started_stages)}) IS NULL"
        ).selectExpr("id + 1 AS id")

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("even", keep_even), ("shifted", fail_once)]
    )
    folders = str(tmp_path), f"{tmp_path}/work"
    with pytest.raises(Exception, match="is not true"):
        corpus_pipeline.resume(spark, *folders)
    assert_rows(corpus_pipeline.resume(spark, *folders), [(1,), (3,)])
    assert started_stages == ["even", "shifted", "shifted"]
    spark.range(4, 6).write.mode("append").parquet(f"{tmp_path}/documents.parquet")
    with pytest.raises(ValueError, match="other input files"):
        corpus_pipeline.resume(spark, *folders)


def test_cli_writes_sequences_and_reuses_stage_outputs_on_rerun(spark, table, tmp_path):
    table(
        [row for row in EDGE_CASE_ROWS if row[0] != 11], "doc_id long, text string"
    ).write.parquet(f"{tmp_path}/documents.parquet")
    table([(6, 1), (9, 1), (12, 0)], "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    folder_args = ["--input-folder", str(tmp_path), "--work-folder", f"{tmp_path}/work"]
    for output in ("first", "second"):
        corpus_pipeline.main([*folder_args, "--output-folder", f"{tmp_path}/{output}"])
    first_run_rows = collect_rows(spark.read.parquet(f"{tmp_path}/first"))
    assert first_run_rows and first_run_rows == collect_rows(
        spark.read.parquet(f"{tmp_path}/second")
    )
    assert all(
        len(list((tmp_path / "work" / name).iterdir())) == 1
        for name, _ in corpus_pipeline.STAGES
    )
