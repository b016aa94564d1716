"""Near-duplicate detection with SimHash (Charikar, 2002): similar texts get fingerprints that differ in few bits."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    row_number,
    struct,
    to_json,
    xxhash64,
)

from plumbline.llm.components import connected_components
from plumbline.llm.hamming import find_hamming_edges
from plumbline.llm.rows import ROW_ID_EXPR, ROW_KEY_COLUMNS, row_key
from plumbline.llm.texts import make_text_udf
from plumbline.operators.joins import LookupSpec, lookup
from plumbline.session import scratch_table

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash as a signed long, by strict bitwise majority of the word shingles' XXH64 hashes.

    Only ASCII letters are lowercased, and repeated shingles count each time. A text with fewer than ``shingle_words``
    words forms a single shingle, and a text with no words has fingerprint zero.
    """
    return make_text_udf(
        lambda: partial(_fingerprint_batch, shingle_words=shingle_words), "long"
    )(text)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each input row's id, ``fingerprint`` and ``component_id`` (the lowest id in its connected component).

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. Null and empty texts (fingerprint
    zero) and duplicate rows are grouped like any others. ``component_id`` is null only if all ids in the group are null.
    Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    grouped = _with_group_representatives(
        docs, shingle_words, max_distance, id_col, text_col
    )
    return grouped.select(
        col("id").alias(id_col), "fingerprint", col("leader.id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row of ``docs`` per group from :func:`near_duplicate_groups`, preserving all columns.

    The row with the lowest id is kept, nulls last. Ties are broken by hash.
    """
    grouped = _with_group_representatives(
        docs, shingle_words, max_distance, id_col, text_col
    )
    duplicate_keys = (
        grouped.filter(
            " OR ".join(f"{name} != leader.{name}" for name in ROW_KEY_COLUMNS)
        )
        .select(ROW_KEY_COLUMNS)
        .distinct()
    )
    tiebreaker = xxhash64(to_json(col("document").dropFields(f"`{text_col}`")))
    keyed_docs = docs.select(*row_key(id_col, text_col), struct("*").alias("document"))
    unique_docs = keyed_docs.withColumn(
        "turn",
        row_number().over(Window.partitionBy(ROW_KEY_COLUMNS).orderBy(tiebreaker)),
    ).filter("turn = 1")
    return unique_docs.join(
        scratch_table(duplicate_keys, "followers"), ROW_KEY_COLUMNS, "left_anti"
    ).select("document.*")


def _with_group_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int, id_col: str, text_col: str
) -> DataFrame:
    """Return each row's ``id``, ``ROW_KEY_COLUMNS``, ``fingerprint`` and group representative (``leader``)."""
    fingerprint_col = fingerprint(text_col, shingle_words).alias("fingerprint")
    fingerprinted = scratch_table(
        docs.select(
            col(id_col).alias("id"), *row_key(id_col, text_col), fingerprint_col
        ),
        "fingerprints",
    )
    sort_key = struct(isnull("id").alias("unnamed"), "id", *ROW_KEY_COLUMNS)
    by_fingerprint = fingerprinted.groupBy("fingerprint").agg(
        F.min(sort_key).alias("leader")
    )
    distinct = scratch_table(by_fingerprint, "distinct-fingerprints")
    labels = connected_components(
        find_hamming_edges(distinct.select("fingerprint"), max_distance)
    )
    labelled = distinct.join(labels.toDF("fingerprint", "label"), "fingerprint", "left")
    labelled = scratch_table(
        labelled.withColumn("label", coalesce("label", "fingerprint")), "components"
    )
    representatives = labelled.groupBy("label").agg(F.min("leader").alias("leader"))
    with_representative = lookup(
        labelled.select("fingerprint", "label"),
        LookupSpec.by(representatives, "label"),
        spread_by="fingerprint",
    )
    return lookup(
        fingerprinted,
        LookupSpec.by(with_representative.drop("label"), "fingerprint"),
        spread_by=ROW_ID_EXPR,
    )


def _fingerprint_batch(texts: pa.Array, shingle_words: int) -> pa.Array:
    return pa.array(
        np.frombuffer(
            b"".join(
                [_compute_simhash(text, shingle_words) for text in texts.to_pylist()]
            ),
            "<i8",
        )
    )


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, [HASH_SEED] * len(words)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).tobytes()
