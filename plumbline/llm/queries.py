"""Predefined corpus queries. Each takes a SparkSession and a folder of ``<table>.parquet`` tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import crc32, inline_outer, lit, lower, lpad, sha2

from plumbline.llm import (
    bpe,
    packing,
    quality_classifier,
    quality_rules,
    repeats,
    simhash,
    token_counts,
    top_k,
)
from plumbline.llm.html_extraction import extract_main_text
from plumbline.llm.licenses import scan_licenses
from plumbline.llm.prefix_trie import build_trie
from plumbline.llm.sharding import write_shards
from plumbline.llm.subwords import Model
from plumbline.llm.texts import utf8_bytes
from plumbline.llm.tokenizing import token_ids, resolve_tokenizer_path
from plumbline.llm.whitening import fit_whitening, whiten
from plumbline.session import scratch_folder

PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_VOCABULARY = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
HOLDOUT_CONDITION = "crc32(string(doc_id)) % 3 <=> 1"


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def packing_token_ids() -> Column:
    """Return the token ids of the ``text`` column, using the sequence packing tokenizer."""
    return token_ids("text", resolve_tokenizer_path(PACKING_TOKENIZER), by_word=True)


def train_quality_model(spark: SparkSession, folder: str) -> Model:
    """Train the quality classifier on the labelled documents, excluding the holdout set."""
    labels = read_corpus_table(spark, folder, "labels").filter(
        f"NOT ({HOLDOUT_CONDITION})"
    )
    return quality_classifier.fit_quality_model(
        read_corpus_table(spark, folder, "documents"), labels
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack document pieces into 2,048-token sequences and return each piece's position and token id checksum."""
    pieces = packing.split_into_pieces(
        read_corpus_table(spark, folder, "documents"), packing_token_ids()
    )
    return packing.pack_pieces(
        pieces.select(
            "doc_id", "piece", "start", "length", crc32("ids").alias("ids_crc32")
        )
    )


def repeated_substring_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated 200-byte substrings and return per-document removal counts and a hash of the remaining bytes."""
    return repeats.remove_repeated_substrings(
        read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    ).selectExpr(
        "document.doc_id",
        "n_bytes",
        "aggregate(spans, 0L, (total, span) -> total + span.stop - span.start) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics, failure bitmask and results under the base and standard policies."""
    return quality_rules.evaluate_rules(
        read_corpus_table(spark, folder, "documents")
    ).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        (~quality_rules.BASE_POLICY.keeps()).alias("base_failed"),
        quality_rules.STANDARD_POLICY.keeps().alias("kept"),
        "failures",
    )


def quality_rule_ablations(spark: SparkSession, folder: str) -> DataFrame:
    """Count the documents and words rejected solely by each rule, for each version of the quality policy."""
    return quality_rules.compute_ablations(
        quality_rules.evaluate_rules(read_corpus_table(spark, folder, "documents"))
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(
        read_corpus_table(spark, folder, "documents")
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def word_piece_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words, greedily matched word pieces and unknown words in each document."""
    vocabulary = token_counts.read_vocabulary(
        resolve_tokenizer_path(COUNTING_VOCABULARY)
    )
    return token_counts.count_tokens(
        read_corpus_table(spark, folder, "documents"), vocabulary
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte-level BPE token count, with hashes of the token ids and the decoded text."""
    tokenizer = bpe.ByteBpe(resolve_tokenizer_path(BYTE_TOKENIZER))
    return bpe.encode_documents(
        read_corpus_table(spark, folder, "documents"), tokenizer
    ).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2(bpe.decode("ids", tokenizer), 256).alias("decoded_sha256"),
    )


def license_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return each license match with its coverage and span. A document with no match gets one row of nulls."""
    return scan_licenses(read_corpus_table(spark, folder, "documents")).select(
        "doc_id", inline_outer("matches")
    )


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    articles = extract_main_text(read_corpus_table(spark, folder, "pages"))
    return articles.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars", "by_consensus"
    )


def top_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """For each embedding whose id is divisible by 100, find the top 10 other embeddings by inner product."""
    vectors = read_corpus_table(spark, folder, "embeddings")
    return top_k.search(top_k.build_index(vectors), vectors.filter("vec_id % 100 = 0"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with the quality classifier and flag those in the holdout set."""
    scored = quality_classifier.score_documents(
        read_corpus_table(spark, folder, "documents"),
        train_quality_model(spark, folder),
    )
    return scored.selectExpr(
        "doc_id", f"{HOLDOUT_CONDITION} AS held_out", "score", "predicted"
    )


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents to 16 shards of similar byte size and read back each document's shard and slot."""
    shards = write_shards(
        read_corpus_table(spark, folder, "documents"), scratch_folder(spark, "shards")
    )
    return shards.read().select(
        *(
            "document.doc_id",
            "size",
            crc32(utf8_bytes("document.text")).alias("text_crc32"),
            lit("bytes").alias("law"),
        ),
        *("shard", "slot", lit(None).cast("int").alias("grown_shard")),
    )


def conversation_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each conversation prefix, with the conversations that share it and the bytes prefix sharing would save."""
    return build_trie(read_corpus_table(spark, folder, "conversations")).nodes


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Apply PCA whitening, reducing each embedding to its top eight components (uncorrelated, with unit variance)."""
    vectors = read_corpus_table(spark, folder, "embeddings")
    return whiten(vectors, fit_whitening(vectors)).drop("embedding")


QUERIES = (
    packed_pieces,
    repeated_substring_removal,
    quality_rule_verdicts,
    quality_rule_ablations,
    simhash_groups,
    word_piece_counts,
    bpe_round_trip,
    license_matches,
    page_main_texts,
    top_inner_products,
    quality_scores,
    balanced_shards,
    conversation_prefixes,
    whitened_embeddings,
)
