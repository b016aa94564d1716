"""Tests for corpus queries run as jobs: CLI execution and recovery from shuffle output loss (as on executor failure)."""

import pytest

from plumbline.llm import queries
from plumbline.llm.__main__ import main
from tests.compare import assert_rows, executed_plan, collect_rows
from tests.test_recovery import drop_shuffle_outputs


def test_query_runs_from_cli(spark, sample_folder, tmp_path):
    main(
        [
            "quality-rule-ablations",
            "--input-folder",
            sample_folder,
            "--output-folder",
            f"{tmp_path}/out",
        ]
    )
    kept_by_policy = dict(
        spark.read.parquet(f"{tmp_path}/out").select("policy", "kept_docs").collect()
    )
    assert kept_by_policy["v1"] > kept_by_policy["v2"] >= kept_by_policy["v3"] > 0


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "query",
    [queries.packed_pieces, queries.page_main_texts, queries.top_inner_products],
)
def test_recomputed_stages_return_same_rows(spark, sample_folder, query):
    result = query(spark, sample_folder)
    expected = collect_rows(result)
    drop_shuffle_outputs(spark)
    assert_rows(result, expected)


@pytest.mark.parametrize(
    ("query", "python_steps"),
    [
        (queries.quality_rule_verdicts, 1),
        (queries.word_piece_counts, 1),
        (queries.license_matches, 1),
        (queries.bpe_round_trip, 2),
    ],
)
def test_per_document_query_scans_two_columns_once_without_shuffle(
    spark, sample_folder, query, python_steps
):
    plan = executed_plan(query(spark, sample_folder))
    assert (
        plan.count("FileScan"),
        plan.count("Exchange"),
        plan.count("ArrowEvalPython"),
    ) == (1, 0, python_steps)
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan
