"""Build packed training sequences from raw documents with two quality filters, two deduplication stages and packing.

Each stage takes a session, the previous stage's output and the corpus table directory. All stages except the last
preserve their input columns, regardless of column names. Every stage accepts an empty table.
No stage truncates long texts.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, crc32, length, lit

from plumbline.llm import packing, quality_classifier, quality_rules, repeats, simhash
from plumbline.llm.queries import (
    packing_token_ids,
    train_quality_model,
    read_corpus_table,
)
from plumbline.session import build_session, scratch_table
from plumbline.sources.files import HadoopFileSystem
from plumbline.sources.store import TableStore


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with the default quality policy, dropping null and empty texts.

    Duplicate rows are evaluated independently. Metrics are computed over the full text.
    """
    return quality_rules.filter_by_policy(docs)


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter documents by classifier score. Null text is scored as empty, and duplicate rows get the same score.

    Long texts are hashed in windows and scored in full. The model is trained on the labelled documents in ``sf_dir``,
    since few negative examples remain after the rule-based filter.
    """
    return quality_classifier.filter_by_quality_score(
        docs, train_quality_model(spark, sf_dir)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash cluster, choosing the lowest id. Null and empty texts form a single cluster.

    Every shingle contributes to the fingerprint, regardless of text length.
    """
    return simhash.drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all duplicated 200-byte substrings and recompute ``n_chars`` (0 for null text).

    Documents that lose all their text, such as duplicate rows, are dropped. Null, empty and short texts are unchanged.
    Long texts are searched in overlapping chunks.
    """
    return repeats.deduplicate_substrings(docs).withColumn(
        "n_chars", coalesce(length("text"), lit(0)).cast("long")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row's token ``ids`` into chunks and pack them into 2,048-token sequences.

    Null or empty text becomes a single EOS token. Long texts are tokenized word by word, even if they have no spaces.
    ``packing.assemble_sequences`` combines the result into one row per sequence.
    """
    return packing.pack_pieces(
        packing.split_into_pieces(docs, packing_token_ids()).withColumn(
            "ids_crc32", crc32("ids")
        )
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all ``STAGES`` to ``documents``, materializing each result as Parquet in the shared checkpoint directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = scratch_table(stage(spark, docs, sf_dir), name)
    return docs


def resume(spark: SparkSession, sf_dir: str, work_folder: str) -> DataFrame:
    """Like :func:`run`, but publish each result to ``work_folder`` so that a restarted job skips completed stages.

    A work folder is tied to one version of the input tables. Raises ``ValueError`` if their files have changed.
    """
    store = TableStore(spark, work_folder)
    fs = HadoopFileSystem(spark, sf_dir)
    input_digests = [
        fs.digest(f"{sf_dir}/{table}.parquet") for table in ("documents", "labels")
    ]
    if store.latest().notes.get("inputs", input_digests) != input_digests:
        raise ValueError(
            f"{work_folder} holds the stages of other input files; choose a new work folder."
        )
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        transaction = store.draft()
        if name not in transaction:
            transaction.replace(name, stage(spark, docs, sf_dir))
            transaction.publish(inputs=input_digests)
        docs = transaction.read(name)
    return docs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "--input-folder",
        required=True,
        help="holds documents.parquet and labels.parquet",
    )
    parser.add_argument(
        "--output-folder", required=True, help="a new folder for the sequences"
    )
    parser.add_argument(
        "--work-folder",
        help="keeps each stage's result, so that a stopped run can be continued",
    )
    args = parser.parse_args(argv)
    spark = build_session("plumbline corpus pipeline")
    input_folder = args.input_folder
    packed_df = (
        resume(spark, input_folder, args.work_folder)
        if args.work_folder
        else run(spark, input_folder)
    )
    packing.assemble_sequences(packed_df).write.parquet(args.output_folder)


if __name__ == "__main__":
    main()
